"""Aggregate tables maintained incrementally from streams.

Late data is always included, so there are no watermarks and aggregates are never finalized.
Low-cardinality keys, such as labels and hours, are aggregated in Spark's state store. For keys
that grow with the data, such as hotels and runs, each micro-batch is aggregated independently and
merged into the output table, which avoids unbounded state on the executors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month

from farelake.functions.dates import parse_trip_date
from farelake.functions.display import month_label
from farelake.operators import hotels
from farelake.operators.charts import aggregate_by_dimension
from farelake.operators.frames import union_with_label
from farelake.operators.requests import (
    REQUIRED_FIELDS,
    aggregate_hourly_health,
    validate_requests,
)
from farelake.operators.runs import latest_readings
from farelake.streaming.runner import read_stream, run_stream
from farelake.streaming.sinks import KeyedTable
from farelake.workspace import Workspace


def stream_flight_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain flight counts and mean prices overall and by type, agency, destination and month."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    dimensions = {
        **{name: col(name) for name in ("flight_type", "agency", "destination")},
        "month": month_label(month(parse_trip_date(col("trip_date")))),
        "all": lit("all"),
    }
    totals_df = aggregate_by_dimension(read_stream(workspace, "flights"), dimensions)
    return _upsert_stream_aggregates(
        workspace, "flight_totals", totals_df, key=["dimension", "label"]
    )


def stream_request_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of successful, incomplete and failed requests for each endpoint."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    statuses_by_endpoint = {}
    for endpoint in REQUIRED_FIELDS:
        requests_df = read_stream(workspace, f"{endpoint}_requests")
        statuses_by_endpoint[endpoint] = validate_requests(
            requests_df, endpoint
        ).select("received_at", "status")
    health_df = aggregate_hourly_health(
        union_with_label(statuses_by_endpoint, "endpoint")
    )
    return _upsert_stream_aggregates(
        workspace, "request_health", health_df, key=["endpoint", "hour_start"]
    )


def stream_hotel_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each hotel's mean price, booking count, mean stay and revenue."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    stats_df = _aggregate_incrementally(
        workspace,
        "current_hotel_stats",
        read_stream(workspace, "hotels"),
        key=hotels.HOTEL_KEY,
        reduce=lambda bookings_df: hotels.with_means(
            hotels.aggregate_hotel_totals(bookings_df)
        ),
        combine=lambda totals_df: hotels.with_means(
            hotels.merge_hotel_totals(totals_df)
        ),
    )
    return stats_df.select(*hotels.HOTEL_KEY, *hotels.STATISTICS)


def stream_latest_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value of each metric for each training run."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    return _aggregate_incrementally(
        workspace,
        "latest_run_metrics",
        read_stream(workspace, "tracked_metrics"),
        key=["run_id", "metric"],
        reduce=latest_readings,
        combine=latest_readings,
    )


def _upsert_stream_aggregates(
    workspace: Workspace, name: str, aggregates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert changed rows of a low-cardinality streaming aggregation into the table ``name``."""
    table = KeyedTable(workspace.spark, workspace.path(name), aggregates_df.schema, key)
    run_stream(workspace, name, aggregates_df, table.upsert, aggregated=True)
    return table.read()


def _aggregate_incrementally(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate each batch by key with ``reduce`` and merge it into the table with ``combine``."""
    table = KeyedTable(
        workspace.spark, workspace.path(name), reduce(rows).schema, key, combine=combine
    )
    run_stream(
        workspace,
        name,
        rows,
        lambda batch_df, batch_id: table.upsert(reduce(batch_df), batch_id),
    )
    return table.read()
