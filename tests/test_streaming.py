"""Streams give the batch answer, whatever the batch boundaries, restarts and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from farelake.operators.frames import create_small_dataframe
from farelake.plans import experiments_sql
from farelake.streaming import cleaning, results_sql, scoring, totals
from farelake.streaming.runner import BATCH_FILES_SETTING, INTERVAL_SETTING
from farelake.streaming.sinks import AppendTable, KeyedTable
from farelake.workspace import DEPTH_SETTING
from tests.support import (
    assert_matches_sql,
    inject_manifest_write_failure,
    append_parquet_file,
    make_timestamp,
    stored,
    to_sorted_tuples,
)

# Job -> its statement, the tables that arrive bit by bit, and those that are there from the start.
STREAMS = {
    totals.stream_flight_totals: (results_sql.FLIGHT_TOTALS, ["flights"], []),
    totals.stream_hotel_stats: (results_sql.CURRENT_HOTEL_STATS, ["hotels"], []),
    totals.stream_latest_run_metrics: (
        experiments_sql.LATEST_READINGS,
        ["tracked_metrics"],
        [],
    ),
    totals.stream_request_health: (
        results_sql.REQUEST_HEALTH,
        ["price_requests", "gender_requests"],
        [],
    ),
    scoring.stream_hotel_recommendations: (
        results_sql.STREAMED_RECOMMENDATIONS,
        ["hotel_requests"],
        ["hotels"],
    ),
}


def inject_failure_before_commit(patch):
    """Stop a stream between a sink's write and Spark's record that the batch is done."""
    for sink, method in ((AppendTable, "append"), (KeyedTable, "upsert")):

        def crashing(*arguments, write=getattr(sink, method)):
            write(*arguments)
            raise OSError("made-up crash")

        patch.setattr(sink, method, crashing)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_batches_restarts_and_a_crash_change_nothing(
    spark, awkward_data, tmp_path, configure, job
):
    statement, arriving, present = STREAMS[job]
    inbox, out = tmp_path / "in", tmp_path / "out"
    configure(BATCH_FILES_SETTING, "1")
    for table in present:
        append_parquet_file(inbox, table, stored(awkward_data, table))

    def deliver_third(part):
        for table in arriving:
            append_parquet_file(inbox, table, stored(awkward_data, table)[part::3])

    deliver_third(2)
    job(spark, inbox, out)
    deliver_third(0)
    deliver_third(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(patch)
        job(spark, inbox, out)
    assert_matches_sql(job(spark, inbox, out), statement, awkward_data)


def test_cleaning_survives_a_crash_and_keeps_its_first_fences(
    spark, awkward_data, tmp_path
):
    inbox, out = tmp_path / "in", tmp_path / "out"
    append_parquet_file(inbox, "flights", stored(awkward_data, "flights"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(patch)
        cleaning.stream_flight_cleaning(spark, inbox, out)
    verdicts = cleaning.stream_flight_cleaning(spark, inbox, out)
    assert_matches_sql(verdicts, results_sql.FLIGHT_VERDICTS, inbox)

    append_parquet_file(inbox, "flights", [{"flight_id": 5000, "price": 9000.0}] * 5000)
    late = cleaning.stream_flight_cleaning(spark, inbox, out).filter("flight_id = 5000")
    assert to_sorted_tuples(late.groupBy("verdict").count()) == [("outlier", 5000)]


def test_a_file_with_an_old_timestamp_is_not_skipped(spark, tmp_path):
    inbox, out = tmp_path / "in", tmp_path / "out"
    append_parquet_file(inbox, "tracked_metrics", [(1, "rmse", 2.0, make_timestamp(1))])
    totals.stream_latest_run_metrics(spark, inbox, out)
    append_parquet_file(inbox, "tracked_metrics", [(2, "rmse", 3.0, make_timestamp(0))])
    os.utime(inbox / "tracked_metrics.parquet" / "part-1.parquet", (1e9, 1e9))
    assert totals.stream_latest_run_metrics(spark, inbox, out).count() == 2


def test_with_an_interval_a_stream_runs_until_it_is_stopped(spark, tmp_path, configure):
    configure(INTERVAL_SETTING, "200 milliseconds")
    inbox = append_parquet_file(
        tmp_path / "in", "tracked_metrics", [(1, "rmse", 2.0, make_timestamp(1))]
    )
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            totals.stream_latest_run_metrics, spark, inbox, tmp_path / "out"
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(
                inbox, "tracked_metrics", [(1, "rmse", 1.0, make_timestamp(2))]
            )
            while sum(progress.numInputRows for progress in query.recentProgress) < 2:
                query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(running.result()) == [(1, "rmse", 1.0, make_timestamp(2))]


def test_a_rollover_leaves_earlier_answers_alone(
    spark, small_data, tmp_path, configure
):
    requests = stored(small_data, "price_requests")
    inbox, out = tmp_path / "in", tmp_path / "out"
    append_parquet_file(inbox, "flights", stored(small_data, "flights"))
    configure(DEPTH_SETTING, "1")
    append_parquet_file(inbox, "price_requests", requests[::2])
    before = to_sorted_tuples(scoring.stream_versioned_scoring(spark, inbox, out))

    configure(DEPTH_SETTING, "5")
    scoring.register_price_version(spark, inbox, out)
    append_parquet_file(inbox, "price_requests", requests[1::2])
    after = scoring.stream_versioned_scoring(spark, inbox, out)

    assert to_sorted_tuples(after.filter("model_version = 1")) == before
    later = after.filter("model_version = 2").select("request_id")
    assert to_sorted_tuples(later) == to_sorted_tuples(
        requests[1::2].select(["request_id"])
    )
    fares = dict(
        after.groupBy("model_version").agg(count_distinct("predicted_price")).collect()
    )
    assert fares[2] > fares[1]


def test_a_batch_writes_no_more_files_than_it_reads(
    spark, awkward_data, tmp_path, configure
):
    configure(DEPTH_SETTING, "1")
    scoring.stream_price_scoring(spark, awkward_data, tmp_path)
    written = list(tmp_path.glob("streamed_price_responses/*/*.parquet"))
    assert 0 < len(written) <= len(os.listdir(f"{awkward_data}/price_requests.parquet"))


def add_values(rows):
    return rows.groupBy("id").agg(F.sum("value").alias("value"))


@pytest.mark.parametrize("adding", [False, True])
def test_small_upserts_leave_the_stored_files_alone(
    spark, tmp_path, monkeypatch, adding
):
    monkeypatch.setattr("farelake.streaming.sinks.MAX_SEGMENTS", 3)
    rows = spark.range(1000).withColumn("value", lit(0).cast("bigint"))
    combine = add_values if adding else None
    table = KeyedTable(spark, str(tmp_path), rows.schema, ["id"], combine)
    table.upsert(rows, 0)
    files, expected = set(tmp_path.glob("*/*.parquet")), dict.fromkeys(range(1000), 0)
    for batch in range(1, 8):
        keys = range(batch % 2, 1000, 50)
        changes = create_small_dataframe(
            spark, [(key, batch) for key in keys], "id bigint, value bigint"
        )
        table.upsert(changes, batch)
        expected |= {key: batch + adding * expected[key] for key in keys}
    assert to_sorted_tuples(table.read()) == list(expected.items())
    assert (
        files <= set(tmp_path.glob("*/*.parquet"))
        and len(list(tmp_path.glob("segment-*"))) <= 6
    )


def test_an_upsert_that_crashes_in_its_manifest_counts_once_when_replayed(
    spark, tmp_path
):
    one = create_small_dataframe(spark, [(1, 1)], "id bigint, value bigint")
    table = KeyedTable(spark, str(tmp_path), one.schema, ["id"], add_values)
    for batch in (0, 1):
        table.upsert(one, batch)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_manifest_write_failure(patch)
        table.upsert(one, 2)
    assert to_sorted_tuples(table.read()) == [(1, 2)]
    for _ in range(2):
        table.upsert(one, 2)
    assert to_sorted_tuples(table.read()) == [(1, 3)]


def test_a_replayed_append_keeps_the_rows_first_written(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), spark.range(1).schema)
    assert to_sorted_tuples(table.read()) == []
    for start, batch_id in ((0, 0), (10, 1), (20, 1)):
        table.append(spark.range(start, start + 1), batch_id)
    assert to_sorted_tuples(table.read()) == [(0,), (10,)]
