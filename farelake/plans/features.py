"""Training data jobs: label encoding, feature tables, the train/test split and class balance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from farelake.functions.hashing import TEST, TRAIN, holdout_side
from farelake.functions.rows import explode_records, sum_or_zero
from farelake.models.encoding import CategoryCodes
from farelake.models.served import read_examples, read_training_set
from farelake.models.tasks import CODE_COLUMNS, GENDER, GENDERS, PRICE, TASKS, Task
from farelake.operators.frames import create_small_dataframe, union_with_label
from farelake.operators.sampling import exact_split
from farelake.session import run_concurrently
from farelake.sources.storage import join_path
from farelake.sources.tables import read_table, overwrite_table
from farelake.workspace import Workspace


def label_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save each task's label encoders, and return the label-to-code lookup table."""
    workspace = Workspace.open(spark, data_dir, out_dir)

    def fit_and_save(task: Task) -> DataFrame:
        categorical_columns = (
            [*CODE_COLUMNS, "gender"] if task.classes else list(CODE_COLUMNS)
        )
        encoder = CategoryCodes.fit(
            read_examples(spark, data_dir, task), categorical_columns
        )
        encoder.save(workspace.path("label_codes", f"task={task.name}"))
        return encoder.table

    tables = run_concurrently(
        spark, [partial(fit_and_save, task) for task in TASKS.values()]
    )
    return union_with_label(dict(zip(TASKS, tables)), "task")


def price_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price models' encoded features and target, with the train/test assignment."""
    features_df = read_training_set(spark, data_dir, PRICE, stored=False).rows
    return features_df.select("flight_id", "side", *PRICE.features, PRICE.target)


def gender_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender models' encoded, unscaled features, label and train/test assignment."""
    features_df = read_training_set(
        spark, data_dir, GENDER.unscaled(), stored=False
    ).rows
    return features_df.select("flight_id", "side", *GENDER.features, GENDER.target)


def scaled_gender_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Standardize the gender features using training split statistics, and save the statistics."""
    training_set = read_training_set(spark, data_dir, GENDER)
    scaler_stats_df = create_small_dataframe(
        spark,
        ((name, *stats) for name, stats in training_set.featurizer.scales.items()),
        "feature string, mean double, deviation double",
    )
    workspace = Workspace.for_models(spark, data_dir, model_dir)
    overwrite_table(
        scaler_stats_df.coalesce(1), join_path(workspace.model_dir, "gender_scales")
    )
    return training_set.rows.select("flight_id", "side", *GENDER.inputs, GENDER.target)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each gender class in the train and test splits."""
    counts_df = (
        read_examples(spark, data_dir, GENDER)
        .groupBy(holdout_side(col("flight_id")).alias("on_side"), GENDER.target)
        .count()
    )
    records = []
    for split in (TRAIN, TEST):
        count_in_split = when(col("on_side") == split, col("count"))
        for code, gender in enumerate(GENDERS):
            class_count = sum_or_zero(when(col(GENDER.target) == code, count_in_split))
            class_share = try_divide(class_count, F.sum(count_in_split))
            group_keys = {"side": split, "gender": gender, GENDER.target: code}
            records.append(
                {**group_keys, "examples": class_count, "share": class_share}
            )
    return counts_df.select(explode_records(records))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign all flights to an exact 80/20 train/test split."""
    return exact_split(read_table(spark, data_dir, "flights"))
