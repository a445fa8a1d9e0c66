"""Jobs for the overview and insights dashboards, as full pages and as individual panels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, desc_nulls_last

from farelake.functions.display import month_label
from farelake.operators import charts
from farelake.operators.frames import union_with_label, union_all
from farelake.operators.ordering import number_rows
from farelake.operators.profiling import count_labels
from farelake.session import run_concurrently
from farelake.sources.storage import checkpoint_dataframe
from farelake.sources.tables import read_inputs, read_table
from farelake.workspace import Workspace

SCATTER_POINTS = 5_000


def overview_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the overview page: totals, types, agencies, genders, prices and monthly volume."""
    inputs = read_inputs(spark, data_dir)
    flights, label = inputs["flights"], col("label")
    counts = checkpoint_dataframe(
        count_labels(flights, ["flight_type", "agency", "destination", "trip_date"])
    )

    def get_flight_counts(field: str) -> DataFrame:
        return counts.filter(col("field") == field).drop("field")

    kpi_sources = {**inputs, "destinations": get_flight_counts("destination")}
    totals = {name: df.agg(count("*").alias("n")) for name, df in kpi_sources.items()}
    panels = {
        "kpi": union_with_label(totals, "label"),
        "flight_type": charts.with_percent(get_flight_counts("flight_type")),
        "agency": get_flight_counts("agency"),
        "gender": charts.count_by(inputs["users"], "gender").toDF("label", "n"),
        "month": charts.sum_counts_by_month(
            get_flight_counts("trip_date"), label
        ).select(month_label(col("month")).alias("label"), "n"),
        "price_bin": charts.compute_histogram(flights, "price").select(
            col("bin").cast("string").alias("label"), "n"
        ),
    }
    workspace = Workspace.open(spark, data_dir, out_dir)
    return workspace.publish("overview_dashboard", union_with_label(panels, "panel"))


def insights_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the insights page: prices by type, stays, top destinations, heatmap and scatter."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    flights = workspace.table("flights")
    hotels = workspace.table("hotels")
    prices_by_type, stay_counts, heatmap, _ = run_concurrently(
        spark,
        [
            partial(_rank_by_avg_price, flights, "flight_type"),
            partial(_build_stay_distribution, hotels),
            partial(charts.price_heatmap, flights, "flight_type", "agency"),
            lambda: workspace.publish(
                "distance_price_series", _build_price_scatter(flights)
            ),
        ],
    )
    panel_sources = {
        "type_price": prices_by_type,
        "stay_days": stay_counts.withColumn(
            "stay_days", col("stay_days").cast("string")
        ),
        "top_destination": charts.most_frequent(flights, "destination"),
    }
    panels = {
        name: df.toDF("position", "label", "value")
        for name, df in panel_sources.items()
    }
    panels["heatmap"] = heatmap.toDF("position", "label", "agency", "value")
    page = union_with_label(panels, "panel").select(
        "panel", "position", "label", "agency", "value"
    )
    return workspace.publish("insights_dashboard", page)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with counts of flights, bookings, users and distinct flight destinations."""
    flights, hotels, users = read_inputs(spark, data_dir).values()
    return flights.agg(
        count("*").alias("flights"), count_distinct("destination").alias("destinations")
    ).select(
        "flights",
        hotels.select(count("*")).scalar().alias("bookings"),
        users.select(count("*")).scalar().alias("users"),
        "destinations",
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per gender and flights per agency, each ranked by descending count."""
    counts = union_all(
        count_labels(read_table(spark, data_dir, table), [field])
        for table, field in (("users", "gender"), ("flights", "agency"))
    )
    ranked = number_rows(counts, "position", [desc("n"), "label"], ["field"])
    return ranked.select("field", col("position").cast("int"), "label", "n")


def flight_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per type, with each type's percentage of the total."""
    flights = read_table(spark, data_dir, "flights")
    return charts.with_percent(charts.count_by(flights, "flight_type"))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per month of the year, aggregated across all years."""
    daily_counts = charts.count_by(read_table(spark, data_dir, "flights"), "trip_date")
    return charts.sum_counts_by_month(daily_counts, col("trip_date")).select(
        "month",
        month_label(col("month")).alias("month_label"),
        col("n").alias("flights"),
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts and bin edges for 50 equal-width price bins."""
    bins = charts.compute_histogram(read_table(spark, data_dir, "flights"), "price")
    return bins.withColumnRenamed("n", "flights")


def avg_price_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and mean price per agency and per flight type."""
    dimensions = {name: col(name) for name in ("agency", "flight_type")}
    return charts.aggregate_by_dimension(
        read_table(spark, data_dir, "flights"), dimensions
    )


def price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per flight type and agency; null for combinations with no flights."""
    return charts.price_heatmap(
        read_table(spark, data_dir, "flights"), "flight_type", "agency"
    )


def stay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hotel bookings per length of stay, ranked from shortest to longest."""
    return _build_stay_distribution(read_table(spark, data_dir, "hotels"))


def top_flight_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten destinations by flight count."""
    top = charts.most_frequent(read_table(spark, data_dir, "flights"), "destination")
    return top.withColumnRenamed("n", "flights")


def top_hotel_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten places by hotel booking count."""
    top = charts.most_frequent(read_table(spark, data_dir, "hotels"), "place")
    return top.withColumnRenamed("n", "bookings")


def distance_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5,000 flights uniformly and return one distance-price series per flight type."""
    return _build_price_scatter(read_table(spark, data_dir, "flights"))


def _build_price_scatter(flights: DataFrame) -> DataFrame:
    return charts.build_scatter_series(
        flights, "flight_type", "distance", "price", SCATTER_POINTS
    )


def _rank_by_avg_price(flights: DataFrame, column: str) -> DataFrame:
    order_by = [desc_nulls_last("avg_price"), column]
    ranked = number_rows(charts.mean_price_by(flights, column), "position", order_by)
    return ranked.select(col("position").cast("int"), column, "avg_price")


def _build_stay_distribution(hotels: DataFrame) -> DataFrame:
    ordered = number_rows(
        charts.count_by(hotels, "stay_days"), "position", ["stay_days"]
    )
    return ordered.select(
        col("position").cast("int"), "stay_days", col("n").alias("bookings")
    )
