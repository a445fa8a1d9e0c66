"""Helpers for reading input tables as streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.session import configured
from farelake.sources.tables import stream_table
from farelake.workspace import Workspace

# Trigger interval, such as "30 seconds". If unset, queries process the available input and stop.
INTERVAL_SETTING = "spark.farelake.stream.interval"
BATCH_FILES_SETTING = "spark.farelake.stream.filesPerBatch"
DEFAULT_BATCH_FILES = 10_000
# Rows are pre-aggregated map-side, and only low-cardinality aggregations are stateful.
STATE_PARTITIONS = 8


def read_stream(workspace: Workspace, table_name: str) -> DataFrame:
    """Read an input table as a file stream."""
    files_per_batch = int(
        workspace.spark.conf.get(BATCH_FILES_SETTING, str(DEFAULT_BATCH_FILES))
    )
    return stream_table(
        workspace.spark, workspace.data_dir, table_name, files_per_batch
    )


def run_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    aggregated: bool = False,
) -> None:
    """Pass each micro-batch to ``write_batch``, resuming from the checkpoint for ``name``.

    An ``aggregated`` stream runs in update mode, so its batches contain only changed aggregates.
    """
    spark = workspace.spark
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.option(
            "checkpointLocation", workspace.path("stream_progress", name)
        )
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    if aggregated:
        # A query captures its config at startup and keeps one state store per shuffle partition.
        with configured(spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS):
            query = writer.start(outputMode="update")
    else:
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
