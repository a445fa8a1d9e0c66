"""Model scoring for requests, historical flights and precomputed offer quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    xxhash64,
)

from farelake.functions import display
from farelake.functions.numbers import round_half_even
from farelake.models.encoding import CategoryCodes
from farelake.models.metrics import class_label, predicted_code
from farelake.models.model import Model
from farelake.models.tasks import CODE_COLUMNS, GENDERS, valid_flights, with_calendar
from farelake.operators.requests import if_ok, get_valid_requests, validate_requests
from farelake.session import get_parallelism
from farelake.sources.storage import checkpoint_dataframe

CURRENCY = "USD"
RESPONSE_DECIMALS = 2
OFFER_COLUMNS = tuple(CODE_COLUMNS)


def score_requests(model: Model, requests: DataFrame) -> DataFrame:
    """Return a prediction and echoed body, or an error, per request to the model's endpoint."""
    prediction = col("prediction")
    response = (
        _gender_response(prediction)
        if model.task.classes
        else _price_response(prediction)
    )
    return model.score(validate_requests(requests, model.task.name)).select(
        "request_id",
        "status",
        "error",
        *(if_ok(value).alias(name) for name, value in response.items()),
        if_ok(col("body")).alias("input"),
    )


def with_percent_columns(gender_responses: DataFrame) -> DataFrame:
    """Flatten the ``probabilities`` map into one column per gender."""
    return gender_responses.select(
        *gender_responses.drop("probabilities", "input").columns,
        *(
            col("probabilities")[gender].alias(f"{gender}_percent")
            for gender in GENDERS
        ),
        "input",
    )


def quote_cards(model: Model, requests: DataFrame) -> DataFrame:
    """Build the price predictor page's display labels for each valid request."""
    price = _round_to_cents(col("prediction"))
    return model.score(get_valid_requests(requests, model.task.name)).select(
        "request_id",
        display.route_label(col("origin"), col("destination")).alias("route_label"),
        "flight_type",
        display.distance_label(col("distance")).alias("distance_label"),
        display.month_label(col("month")).alias("month_label"),
        display.weekday_label(col("dayofweek")).alias("weekday_label"),
        price.alias("predicted_price"),
        display.price_label(price).alias("price_label"),
    )


def predict_flight_prices(model: Model, flights: DataFrame) -> DataFrame:
    """Return predicted prices and residuals; null if date, duration or distance is missing."""
    prediction = col("prediction")
    return model.predict(model.featurizer.apply(with_calendar(flights))).select(
        "flight_id",
        "price",
        prediction.isNotNull().alias("scored"),
        "unseen",
        prediction.alias("predicted_price"),
        (col("price") - prediction).alias("residual"),
    )


def quote_offers(model: Model, flights: DataFrame) -> DataFrame:
    """Predict a fare per observed route, flight type and agency for every month and weekday."""
    grid = (
        valid_flights(flights)
        .groupBy(*OFFER_COLUMNS)
        .agg(avg("duration").alias("duration"), avg("distance").alias("distance"))
        # Offers are small but expensive to score, so stop AQE coalescing them into one partition.
        .repartition(get_parallelism(flights.sparkSession), xxhash64(*OFFER_COLUMNS))
        .transform(model.featurizer.apply)
        .withColumn("month", explode(sequence(lit(1), lit(len(display.MONTHS)))))
        .withColumn(
            "dayofweek", explode(sequence(lit(0), lit(len(display.WEEKDAYS) - 1)))
        )
    )
    return model.predict(grid).select(
        *OFFER_COLUMNS,
        "duration",
        "distance",
        "month",
        "dayofweek",
        _round_to_cents(col("prediction")).alias("predicted_price"),
    )


def unseen_labels(
    codes: CategoryCodes, requests: DataFrame, endpoint: str
) -> DataFrame:
    """Return out-of-vocabulary labels and the fraction of valid requests containing each."""
    # Include null labels so that each field's counts sum to the number of valid requests.
    counts = checkpoint_dataframe(
        get_valid_requests(requests, endpoint)
        .unpivot([], list(OFFER_COLUMNS), "field", "label")
        .groupBy("field", "label")
        .agg(count("*").alias("requests"))
    )
    num_valid = (
        counts.filter(col("field") == OFFER_COLUMNS[0])
        .select(F.sum("requests"))
        .scalar()
    )
    return (
        counts.dropna(subset="label")
        .join(codes.table, ["field", "label"], "left_anti")
        .withColumn("share", col("requests") / num_valid)
    )


def _price_response(price: Column) -> dict[str, Column]:
    return {"predicted_price": _round_to_cents(price), "currency": lit(CURRENCY)}


def _gender_response(male_probability: Column) -> dict[str, Column]:
    percentages = [
        round_half_even(probability * 100, RESPONSE_DECIMALS)
        for probability in (1 - male_probability, male_probability)
    ]
    return {
        "predicted_gender": class_label(predicted_code(male_probability), GENDERS),
        "confidence_percent": greatest(*percentages),
        "probabilities": map_from_arrays(lit(list(GENDERS)), array(*percentages)),
    }


def _round_to_cents(price: Column) -> Column:
    return round_half_even(price, RESPONSE_DECIMALS)
