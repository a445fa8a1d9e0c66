"""Detect and redact credentials using regex patterns and a string randomness model.

Texts are scanned in full with row-level column expressions, so no shuffle is required.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from farelake.llm.corpus import text_or_empty
from farelake.llm.expressions import let, prefix_scan
from farelake.llm.markov import RandomnessModel

# Secret kinds in tie-breaking order, followed by the regex for each.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
LONG_TOKEN = r"[A-Za-z0-9+/_-]{20,}"

MIN_VALUE_LENGTH = 6
MIN_LOG_RATIO = 0.4
PLACEHOLDER = "[SECRET]"


def find_secrets(
    docs: DataFrame, model: RandomnessModel, threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add ``secrets``: (start, kind, end) spans in code points, sorted by start and then kind.

    ``assign`` covers an entire assignment of a value of at least six characters to a name such as
    ``password``. ``access`` is a cloud access key, and ``hex`` is a long hexadecimal string.
    ``random`` is any long token whose log-likelihood ratio per transition exceeds ``threshold``.
    Spans of different kinds may overlap, and end offsets are exclusive.

    Null or empty text yields no spans. Rows are scanned independently, so duplicates get the same
    result. See the package docstring for how extra columns and empty tables are handled.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(text_or_empty(), model, threshold)
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Replace secrets in ``text`` with ``PLACEHOLDER``, merging overlapping or adjacent spans.

    All rows and columns are preserved, and null text stays null.
    """
    text = col("text").cast("string")

    def redact(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], greatest)
        segments = let(
            split(text, ""),
            lambda chars: let(
                max_ends, lambda ends: _text_outside_spans(chars, spans, ends)
            ),
        )
        return when(size(spans) > 0, array_join(segments, PLACEHOLDER)).otherwise(text)

    return docs.withColumn(
        "text", let(_find_secret_spans(text_or_empty(), model, threshold), redact)
    )


def _find_secret_spans(
    text: Column, model: RandomnessModel, threshold: float
) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return length(regexp_extract(match, ASSIGNMENT, 2)) >= MIN_VALUE_LENGTH

    spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT, has_min_value_length),
        _find_match_spans(text, "access", ACCESS_KEY),
        _find_match_spans(text, "hex", HEX_RUN),
        _find_match_spans(
            text, "random", LONG_TOKEN, lambda match: model.score(match) > threshold
        ),
    )
    return transform(sort_array(spans), lambda span: span.dropFields("order"))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return spans for the leftmost, non-overlapping regex matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are derived from a running sum of the lengths of
    the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches, prefix_scan(lengths, lambda left, right: left + right), build_span
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            (end - length(match)).alias("start"),
            lit(KINDS.index(kind)).alias("order"),
            lit(kind).alias("kind"),
            end.alias("end"),
        )
        return when(predicate(match), struct(*fields))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _text_outside_spans(chars: Column, spans: Column, max_ends: Column) -> Column:
    """Return the text segments around the spans, with null between overlapping or adjacent ones."""

    def extract_segment(end: Column, i: Column) -> Column:
        start = coalesce(get(max_ends, i - 1), lit(0))
        should_keep = (end > start) | (i == 0) | (i == size(spans))
        return when(should_keep, array_join(F.slice(chars, start + 1, end - start), ""))

    return transform(array_append(spans["start"], size(chars)), extract_segment)
