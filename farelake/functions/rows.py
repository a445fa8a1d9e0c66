"""Column expressions for reshaping rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Values may be columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for ``select`` so that each is evaluated only once per row.

    Spark inlines a column's expression into every filter that references it, which would repeat an
    expensive parse and bloat the generated code. A generator acts as an optimization barrier.
    """
    return explode_records([columns])


def null(data_type: str) -> Column:
    """Return a null literal cast to ``data_type``."""
    return lit(None).cast(data_type)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
