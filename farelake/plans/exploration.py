"""Exploratory analysis of flights, hotels and users: profiles, summaries, samples and joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, year

from farelake.functions.dates import calendar_parts, parse_trip_date
from farelake.functions.display import month_label, weekday_label
from farelake.functions.rows import explode_records
from farelake.operators import charts, profiling, travellers
from farelake.operators.frames import union_with_label, union_all
from farelake.operators.ordering import top_n_rows
from farelake.operators.sampling import sample_rows
from farelake.sources.tables import read_inputs, read_table
from farelake.workspace import Workspace

PREVIEW_ROWS = 5
SAMPLE_ROWS = 3_000

NUMERIC_COLUMNS = {
    "flights": ("price", "duration", "distance"),
    "hotels": ("stay_days", "price", "total"),
    "users": ("age",),
}
IDENTIFIER_COLUMNS = {
    "flights": ("destination", "flight_id", "user_code"),
    "hotels": ("hotel_name", "user_code"),
    "users": ("code",),
}
# Report labels for ``profiling.SUMMARY_STATISTICS``, in the same order.
SUMMARY_ITEMS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the exploratory analysis report.

    Covers table sizes, flight null counts, price and age statistics, gender counts, mean price per
    agency and the most booked places.
    """
    inputs = read_inputs(spark, data_dir)
    flights, hotels, users = inputs.values()
    size_dfs = (
        df.select(
            explode_records(
                [
                    {"section": "rows", "item": name, "value": count("*")},
                    {"section": "columns", "item": name, "value": len(df.columns)},
                ]
            )
        )
        for name, df in inputs.items()
    )
    summary_df = _describe_price_and_age(flights, users).select(
        explode_records(
            {
                "section": col("column_name"),
                "item": item,
                "value": col(name).cast("double"),
            }
            for item, name in zip(SUMMARY_ITEMS, profiling.SUMMARY_STATISTICS)
        )
    )
    sections = {
        "flight_nulls": profiling.profile_columns(flights).select(
            "column_name", "null_count"
        ),
        "gender": charts.count_by(users, "gender"),
        "agency_price": charts.mean_price_by(flights, "agency"),
        "top_places": charts.most_frequent(hotels, "place").drop("position"),
    }
    sections_df = union_with_label(
        {name: df.toDF("item", "value") for name, df in sections.items()}, "section"
    )
    report_df = union_all([summary_df, *size_dfs, sections_df])
    return Workspace.open(spark, data_dir, out_dir).publish(
        "exploration_report", report_df
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and null count of every column in the three input tables."""
    inputs = read_inputs(spark, data_dir).items()
    return union_with_label(
        {name: profiling.profile_columns(df) for name, df in inputs}, "table_name"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of flight price and user age."""
    return _describe_price_and_age(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "users")
    )


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize numeric columns with approximate quartiles, in one pass per input table."""
    summaries = {
        name: profiling.describe_approximately(df, NUMERIC_COLUMNS[name])
        for name, df in read_inputs(spark, data_dir).items()
    }
    return union_with_label(summaries, "table_name")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of destinations, flight IDs, hotel names and user codes."""
    estimates = {
        name: profiling.estimate_distinct(df, IDENTIFIER_COLUMNS[name])
        for name, df in read_inputs(spark, data_dir).items()
    }
    return union_with_label(estimates, "table_name")


def distinct_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct flight types, agencies and hotel places for the dropdowns."""
    flights, hotels = (
        read_table(spark, data_dir, name) for name in ("flights", "hotels")
    )
    label_counts_df = profiling.count_labels(
        flights, ["flight_type", "agency"]
    ).unionByName(profiling.count_labels(hotels, ["place"]))
    return profiling.with_label_position(label_counts_df.drop("n"))


def preview_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five flights, ordered by flight ID."""
    return _preview(read_table(spark, data_dir, "flights"))


def preview_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five hotel bookings, ordered by booking ID."""
    return _preview(read_table(spark, data_dir, "hotels"))


def preview_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five users, ordered by user code."""
    return _preview(read_table(spark, data_dir, "users"))


def sample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable uniform sample of 3,000 flights for plotting."""
    return sample_rows(read_table(spark, data_dir, "flights"), SAMPLE_ROWS)


def flight_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flight dates into calendar parts and labels, flagging missing and invalid dates."""
    date_text = col("date_text")
    trip_date = col("trip_date")
    date_parts = calendar_parts(trip_date)
    date_state = (
        when(date_text.isNull(), "missing")
        .when(trip_date.isNull(), "invalid")
        .otherwise("valid")
    )
    return (
        read_table(spark, data_dir, "flights")
        .withColumns({"date_text": trip_date, "trip_date": parse_trip_date(trip_date)})
        .select(
            "flight_id",
            date_text,
            date_state.alias("date_state"),
            trip_date,
            year(trip_date).alias("year"),
            *(part.alias(name) for name, part in date_parts.items()),
            month_label(date_parts["month"]).alias("month_label"),
            weekday_label(date_parts["dayofweek"]).alias("weekday_label"),
        )
    )


def flights_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to user profiles, excluding users who declined to state a gender."""
    users = travellers.drop_unstated_gender(read_table(spark, data_dir, "users"))
    return travellers.join_user_profiles(read_table(spark, data_dir, "flights"), users)


def bookings_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hotel bookings to user profiles."""
    return travellers.join_user_profiles(
        read_table(spark, data_dir, "hotels"), read_table(spark, data_dir, "users")
    )


def user_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights and bookings dropped or duplicated by a join to users, by reason."""
    trip_tables = read_inputs(spark, data_dir)
    users = trip_tables.pop("users")
    audits = {
        name: travellers.audit_profile_join(df, users)
        for name, df in trip_tables.items()
    }
    return union_with_label(audits, "table_name")


def _describe_price_and_age(flights: DataFrame, users: DataFrame) -> DataFrame:
    values_df = union_all([flights.select("price"), users.select("age")])
    return profiling.describe_exactly(values_df, values_df.columns)


def _preview(rows: DataFrame) -> DataFrame:
    return top_n_rows(rows, PREVIEW_ROWS, rows.columns)
