"""Jobs that validate, encode and score logged prediction requests, plus batch inference jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, least

from farelake.models import serving
from farelake.models.encoding import CategoryCodes
from farelake.models.served import read_examples, read_training_set, served_model
from farelake.models.serving import OFFER_COLUMNS
from farelake.models.tasks import GENDER, PRICE, TASKS, Task
from farelake.operators.frames import ensure_parallelism, union_with_label
from farelake.operators.requests import get_valid_requests, validate_requests
from farelake.session import run_concurrently
from farelake.sources.tables import read_table
from farelake.workspace import Workspace


def validate_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, missing keys and parsed fields of each price request."""
    return _load_validated_requests(spark, data_dir, PRICE)


def validate_gender_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, missing keys and parsed fields of each gender request."""
    return _load_validated_requests(spark, data_dir, GENDER)


def encode_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid price requests as model features, each with a count of unseen categories."""
    return _load_encoded_requests(spark, data_dir, PRICE).select(
        "request_id", *PRICE.inputs, "unseen"
    )


def encode_gender_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid gender requests as standardized model features."""
    return _load_encoded_requests(spark, data_dir, GENDER).select(
        "request_id", *GENDER.inputs
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unseen request categories, which the models silently encode as 0."""

    def build_report(task: Task) -> DataFrame:
        codes = CategoryCodes.fit(read_examples(spark, data_dir, task), OFFER_COLUMNS)
        return serving.unseen_labels(
            codes, read_requests(spark, data_dir, task), task.name
        )

    reports = run_concurrently(
        spark, [partial(build_report, task) for task in TASKS.values()]
    )
    return union_with_label(dict(zip(TASKS, reports)), "endpoint")


def score_price_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score price requests with the served model and write a prediction or an error for each."""
    return _publish_responses(Workspace.open(spark, data_dir, out_dir), PRICE)


def score_gender_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score gender requests and write a label with percentages, or an error, for each."""
    responses = _publish_responses(Workspace.open(spark, data_dir, out_dir), GENDER)
    return serving.with_percent_columns(responses)


def price_quote_cards(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build the predictor page's route, calendar, distance and price labels per valid request."""
    model = served_model(Workspace.for_models(spark, data_dir, model_dir), PRICE)
    return serving.quote_cards(model, read_requests(spark, data_dir, PRICE))


def rescore_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all flights with the saved price model, including those with a missing price."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    scored_df = serving.predict_flight_prices(
        served_model(workspace, PRICE), workspace.table("flights")
    )
    return workspace.publish("scored_flights", scored_df)


def fare_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a predicted fare per offer, month and weekday, and return statistics per offer."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    quotes = serving.quote_offers(
        served_model(workspace, PRICE), workspace.table("flights")
    )
    min_price = F.min("predicted_price")
    max_price = F.max("predicted_price")
    # Clamp the mean: floating-point error can push the average of equal fares outside [min, max].
    mean_price = greatest(min_price, least(max_price, avg("predicted_price")))
    return (
        workspace.publish("fare_grid", quotes)
        .groupBy(*OFFER_COLUMNS, "duration", "distance")
        .agg(
            count("*").alias("quotes"),
            min_price.alias("min_price"),
            mean_price.alias("mean_price"),
            max_price.alias("max_price"),
        )
    )


def read_requests(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    """Read the ID and body of each request logged by the task's service."""
    requests = read_table(spark, data_dir, f"{task.name}_requests")
    return ensure_parallelism(requests.select("request_id", "body"))


def _load_validated_requests(
    spark: SparkSession, data_dir: str, task: Task
) -> DataFrame:
    return validate_requests(read_requests(spark, data_dir, task), task.name).drop(
        "body", "error"
    )


def _load_encoded_requests(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    featurizer = read_training_set(spark, data_dir, task, stored=False).featurizer
    return featurizer.apply(
        get_valid_requests(read_requests(spark, data_dir, task), task.name)
    )


def _publish_responses(workspace: Workspace, task: Task) -> DataFrame:
    requests = read_requests(workspace.spark, workspace.data_dir, task)
    responses = serving.score_requests(served_model(workspace, task), requests)
    return workspace.publish(f"{task.name}_responses", responses)
