"""Split and parse the fields of a single CSV line.

``from_csv`` silently repairs malformed quoting and needs the column count in advance. Input schemas
vary between files and malformed input must be rejected, so lines are split with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from farelake.functions.dates import parse_trip_date
from farelake.functions.numbers import parse_double, parse_whole_number

# Null markers used by upstream sources. Lowercase "none" is excluded: it is a valid gender value.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null", "None")

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r',"?+((?<=")(?:[^"]++|"")*+|[^",]*+)'
_LINE_BREAK = "\n"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    The line must not contain line breaks.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_CONTENT))
    unescaped = replace(array_join(raw_fields, _LINE_BREAK), lit('""'), lit('"'))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE), split(unescaped, _LINE_BREAK)
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~field.isin(*MISSING_MARKERS), field)


def parse_field(text: Column, data_type: str) -> Column:
    """Parse text as ``string``, ``date``, ``double`` or an integer type; null if invalid."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_trip_date(text)
    if data_type == "double":
        return parse_double(text)
    return parse_whole_number(text, data_type)
