"""Dashboard label formatting for date parts, routes, distances and prices."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, get, lit, rint, substring, when

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
CITY_LABEL_WIDTH = 15


def month_label(month: Column) -> Column:
    """Map 1-12 to ``Jan`` through ``Dec``; null if out of range."""
    return _label(month, MONTHS, first=1)


def weekday_label(dayofweek: Column) -> Column:
    """Map 0-6 to ``Monday`` through ``Sunday``; null if out of range."""
    return _label(dayofweek, WEEKDAYS, first=0)


def route_label(origin: Column, destination: Column) -> Column:
    """Join both cities with an arrow, truncated to fit a dashboard card; null if either is null."""
    start, end = (
        substring(city, 1, CITY_LABEL_WIDTH) for city in (origin, destination)
    )
    return concat(start, lit("... → "), end, lit("..."))


def distance_label(distance: Column) -> Column:
    """Format a distance in whole kilometres, e.g. ``1,204 km``."""
    # Adding 0.0 normalizes negative zero, so small negative distances don't display as "-0".
    return concat(format_number(rint(distance) + 0.0, 0), lit(" km"))


def price_label(price: Column) -> Column:
    """Dollars and cents, like ``$1,204.50 USD``."""
    return concat(lit("$"), format_number(price, 2), lit(" USD"))


def _label(index: Column, labels: Sequence[str], first: int) -> Column:
    in_range = index.between(first, first + len(labels) - 1)
    return when(in_range, get(lit(list(labels)), index - first))
