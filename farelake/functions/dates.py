"""Trip date parsing and date part extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    month,
    replace,
    substring_index,
    weekday,
    when,
)

_MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_trip_date(text: Column) -> Column:
    """Parse an M/D/YYYY string as a date; null for other formats and invalid dates."""
    year = substring_index(text, "/", -1)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso_date = concat_ws("-", year, month_and_day)
    return when(text.rlike(_MONTH_DAY_YEAR), iso_date.try_cast("date"))


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return ``month`` (1 to 12) and ``dayofweek`` (Monday=0 to Sunday=6) for ``withColumns``."""
    return {"month": month(date_col), "dayofweek": weekday(date_col)}
