"""Test helpers for building input datasets and comparing results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from farelake.session import configured
from farelake.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLE_SCHEMAS["tracked_runs"]["params"]: pa.list_(
        pa.struct([("param", pa.string()), ("setting", pa.string())])
    ),
}


@contextmanager
def as_if_large(spark):
    """Lower size thresholds so small tables trigger salting, partitioning and candidate pruning."""
    with (
        configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        pytest.MonkeyPatch.context() as patch,
    ):
        patch.setattr("farelake.operators.joins.BROADCAST_BYTES", -1)
        patch.setattr("farelake.operators.ladder.SHORT_LADDER", 2)
        patch.setattr("farelake.operators.ordering.COPIES_PER_TASK", 3)
        patch.setattr("farelake.operators.shortlist.MAX_FAN_OUT", 0)
        patch.setattr("farelake.models.encoding.SMALL_VOCABULARY", 2)
        yield


def inject_manifest_write_failure(patch: pytest.MonkeyPatch) -> None:
    """Make every manifest write raise OSError after writing half of its content."""

    def write_half_and_fail(spark, path, text):
        Path(path).write_text(text[: len(text) // 2])
        raise OSError("made-up crash")

    patch.setattr("farelake.sources.manifests.write_text", write_half_and_fail)


def run_jobs_concurrently(
    jobs: Iterable, run: Callable[..., DataFrame]
) -> dict[Callable, Future]:
    """Run jobs in a thread pool and map each to a completed future of its Arrow result.

    Jobs run concurrently because a single job on small tables leaves cores idle.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {job: pool.submit(lambda job: run(job).toArrow(), job) for job in jobs}


def make_timestamp(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 1, 1, hour, minute, tzinfo=UTC)


def make_arrow_table(table: str, rows) -> pa.Table:
    """Build an Arrow table with the named table's schema from dicts or tuples in column order."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_parquet_file(data_dir, table: str, rows) -> str:
    """Append one Parquet file to a table in `data_dir` and return `data_dir` as a string."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)
    return str(data_dir)


def stored(data_dir, table: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table}.parquet")


def make_dataframe(spark, table: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(query))


def to_sorted_tuples(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to tuples, sorted ignoring floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(value):
    if isinstance(value, float):
        value = float(f"{round(value, 9):.6g}")
    return (
        value is not None,
        value if isinstance(value, (int, float, datetime)) else str(value),
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
