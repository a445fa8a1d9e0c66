"""IQR-based price outlier bounds and flight record validation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from farelake.functions.dates import calendar_parts, parse_trip_date
from farelake.functions.rows import evaluate_once
from farelake.operators.quantiles import approximate_quantiles, exact_quantiles

# Tukey's rule: values more than this many interquartile ranges beyond Q1 or Q3 are outliers.
IQR_MULTIPLIER = 1.5
KEPT = "kept"
REJECTION_REASONS = ("bad_date", "no_price", "outlier")

_QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class Fences:
    """Quartiles and Tukey outlier bounds of a column. All are None if it has no non-null values."""

    q1: float | None
    q3: float | None
    lower_fence: float | None
    upper_fence: float | None

    @classmethod
    def exact(
        cls, df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        """Compute the bounds from exact quartiles."""
        return cls._around(*exact_quantiles(df, column, _QUARTILES).first(), multiplier)

    @classmethod
    def approximate(
        cls, df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        """Compute the bounds from approximate quartiles, which avoids shuffling the values."""
        quartile_aggs = approximate_quantiles(column, _QUARTILES)
        return cls._around(*df.agg(*quartile_aggs.values()).first(), multiplier)

    @classmethod
    def _around(cls, q1: float | None, q3: float | None, multiplier: float) -> "Fences":
        if q1 is None:
            return cls(None, None, None, None)
        margin = multiplier * (q3 - q1)
        return cls(q1, q3, q1 - margin, q3 + margin)

    def admit(self, column: str) -> Column:
        """Return an inclusive bounds predicate that can be pushed down to a Parquet scan."""
        return col(column).between(
            self._bound("lower_fence"), self._bound("upper_fence")
        )

    def audit(self, df: DataFrame, column: str) -> DataFrame:
        """Return one row with the bounds and counts of rows null, below, above or within them."""
        value = col(column)
        return df.agg(
            *(self._bound(name).alias(name) for name in vars(self)),
            count("*").alias("total_rows"),
            count_if(value.isNull()).alias("null_rows"),
            count_if(value < self._bound("lower_fence")).alias("below_rows"),
            count_if(value > self._bound("upper_fence")).alias("above_rows"),
            count_if(self.admit(column)).alias("kept_rows"),
        )

    def _bound(self, name: str) -> Column:
        return lit(getattr(self, name)).cast("double")


def validate_flights(flights: DataFrame, fences: Fences) -> DataFrame:
    """Parse ``trip_date``, then add its calendar parts and a validation ``verdict``.

    The verdict is the first of ``REJECTION_REASONS`` that applies, or ``KEPT``. A null date is
    valid. The raw date string is preserved in ``date_text`` for debugging rejected dates.
    """
    raw_date = col("trip_date")
    parsed_date = col("day")
    bad_date, no_price, outlier = REJECTION_REASONS
    verdict = (
        when(raw_date.isNotNull() & parsed_date.isNull(), bad_date)
        .when(col("price").isNull(), no_price)
        .when(~fences.admit("price"), outlier)
        .otherwise(KEPT)
    )
    derived_columns = {
        "trip_date": parsed_date,
        "date_text": raw_date,
        **calendar_parts(parsed_date),
        "verdict": verdict,
    }
    parsed = flights.select("*", evaluate_once(day=parse_trip_date(raw_date)))
    return parsed.withColumns(derived_columns).drop("day")


def filter_valid_flights(validated_flights: DataFrame) -> DataFrame:
    """Return the flights that passed validation, with a typed date, month and weekday."""
    return validated_flights.filter(col("verdict") == KEPT).drop("date_text", "verdict")
