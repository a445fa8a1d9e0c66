"""Column expressions for words and arrays that scale near-linearly with text length."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
)

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the ``words`` in the text."""
    return size(words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if used in a higher-order function."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")

        def combine_at(x: Column, i: Column) -> Column:
            return when(i < stride, x).otherwise(combine(get(acc, i - stride), x))

        return transform(acc, combine_at)

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values, scan)


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a large array from a single literal; ``lit`` would create one expression per element."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")
