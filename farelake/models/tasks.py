"""Feature definitions and example selection for the price and gender prediction tasks."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from farelake.functions.dates import calendar_parts, parse_trip_date
from farelake.functions.rows import evaluate_once
from farelake.operators.travellers import join_user_profiles

# Class labels, ordered by class code.
GENDERS = ("female", "male")

# Categorical column -> encoded column.
CODE_COLUMNS = {
    "origin": "from_enc",
    "destination": "to_enc",
    "flight_type": "flight_type_enc",
    "agency": "agency_enc",
}


@dataclass(frozen=True)
class Task:
    """A target and its ordered features. Setting ``classes`` makes it a classification task."""

    name: str
    features: tuple[str, ...]
    target: str
    standardized: bool = False
    classes: tuple[str, ...] | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        """The model's input columns: the features, or their standardized counterparts."""
        if not self.standardized:
            return self.features
        return tuple(name.removesuffix("_enc") + "_z" for name in self.features)

    def unscaled(self) -> "Task":
        """Return a copy of the task with standardization disabled."""
        return replace(self, standardized=False)


PRICE = Task(
    name="price",
    features=(
        "from_enc",
        "to_enc",
        "flight_type_enc",
        "duration",
        "distance",
        "agency_enc",
        "month",
        "dayofweek",
    ),
    target="price",
)
GENDER = Task(
    name="gender",
    features=(
        "age",
        "from_enc",
        "to_enc",
        "flight_type_enc",
        "price",
        "duration",
        "distance",
        "agency_enc",
        "month",
    ),
    target="gender_enc",
    standardized=True,
    classes=GENDERS,
)
TASKS = {task.name: task for task in (PRICE, GENDER)}


def with_calendar(flights: DataFrame) -> DataFrame:
    """Add the trip's ``day``, ``month`` and ``dayofweek``; all null for an invalid date."""
    parsed = flights.select("*", evaluate_once(day=parse_trip_date(col("trip_date"))))
    return parsed.withColumns(calendar_parts(col("day")))


def valid_flights(flights: DataFrame) -> DataFrame:
    """Return price examples: flights with a valid date and no nulls except in ``user_code``."""
    required_cols = [name for name in flights.columns if name != "user_code"]
    return with_calendar(flights.dropna(subset=required_cols)).dropna(subset="day")


def gender_examples(flights: DataFrame, users: DataFrame) -> DataFrame:
    """Return gender examples: valid flights joined to user profiles with known age and gender."""
    labelled = users.filter(col("gender").isin(*GENDERS) & col("age").isNotNull())
    code = array_position(lit(list(GENDERS)), col("gender")).cast("int") - 1
    return join_user_profiles(
        valid_flights(flights), labelled.withColumn(GENDER.target, code)
    )


def task_examples(task: Task, load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the task's examples, calling ``load_table`` only for the tables it needs."""
    if task.name == GENDER.name:
        return gender_examples(load_table("flights"), load_table("users"))
    return valid_flights(load_table("flights"))
