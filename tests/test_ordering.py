"""Tests for ranking, running totals, quantiles and joins on skewed data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    least,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from farelake.operators import joins
from farelake.operators.frames import create_small_dataframe
from farelake.operators.ordering import (
    number_duplicates,
    with_running_totals,
    top_n_per_group,
)
from farelake.operators.quantiles import exact_quantiles
from tests.support import assert_same_rows, get_executed_plan, to_sorted_tuples


@pytest.fixture
def uncoalesced(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def largest_partition_share(df):
    partition_sizes = Counter(df.select(spark_partition_id()).collect()).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_running_totals_match_window_aggregation(spark, any_scale):
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["a", "b", None]
    data = [
        (rng.choice(keys), step, rng.choice([None, *range(-3, 9)]))
        for step in range(600)
    ]
    df = create_small_dataframe(spark, data, "key string, step int, amount int")
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        zeroifnull(F.sum("amount").over(window.orderBy(desc("step")))),
        F.sum("amount").over(window),
    )
    totals = with_running_totals(df, {"total": col("amount")}, [desc("step")], ["key"])
    assert_same_rows(totals.select(*df.columns, "total", "total_overall"), expected)


def test_running_totals_distribute_single_group_across_partitions(spark, uncoalesced):
    totals = with_running_totals(spark.range(20_000), {"total": col("id")}, ["id"])
    assert largest_partition_share(totals) < 0.5
    assert "SinglePartition" not in get_executed_plan(totals)


def test_top_n_per_group_prunes_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    top_n = top_n_per_group(df, 2, [desc("id")], ["key"])
    assert "Partial" in get_executed_plan(top_n).split("Exchange")[1]
    assert to_sorted_tuples(top_n) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]


def test_duplicates_are_numbered_consecutively(spark, any_scale):
    value_counts = {"a": 1, "b": 3, None: 4, "c": 9, "d": 10}
    df = create_small_dataframe(
        spark, [(value,) for value in Counter(value_counts).elements()], "x string"
    )
    expected = [
        (value, i + 1) for value, count in value_counts.items() for i in range(count)
    ]
    assert_same_rows(number_duplicates(df, "copy"), expected)


def test_exact_quantiles_match_numpy(spark, any_scale):
    rng = np.random.default_rng(0)
    samples = {
        "single": [7.0],
        "four": [1.0, 2.0, 3.0, 10.0],
        "spread": rng.normal(size=1001).tolist(),
        "hot": [5.0] * 400 + rng.uniform(0, 10, 602).tolist(),
    }
    data = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "odd": 0.333, "high": 1.0}
    result = exact_quantiles(
        create_small_dataframe(spark, data, "name string, x double"),
        "x",
        probabilities,
        by=["name"],
    )
    quantile_levels = list(probabilities.values())
    assert_same_rows(
        result,
        [(name, *np.quantile(x, quantile_levels)) for name, x in samples.items()],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, uncoalesced, how):
    join_key = when(col("id") % 3 == 0, 1).when(col("id") % 50 != 1, col("id") % 40)
    df = spark.range(0, 900, numPartitions=6).withColumn("key", join_key)
    lookup_rows = [(value, str(value)) for value in [*range(30), 1, 5, None]]
    lookup = create_small_dataframe(spark, lookup_rows, "key int, name string")
    assert_same_rows(
        joins.salted_join(df, lookup, ["key"], how), df.join(lookup, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, uncoalesced):
    df = spark.range(0, 8000, numPartitions=16).select(least("id", lit(0)).alias("key"))
    lookup = spark.range(10).withColumnRenamed("id", "key")
    assert largest_partition_share(df.join(lookup, "key")) == 1
    assert largest_partition_share(joins.salted_join(df, lookup, ["key"])) <= 0.5


def test_lookup_is_broadcast_only_within_size_limit(spark, uncoalesced, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = spark.range(100)
    small_lookup, large_lookup = (
        df.withColumn("text", lit("x" * width)) for width in (1, 200)
    )
    assert "Broadcast" in get_executed_plan(joins.join_lookup(df, small_lookup, ["id"]))
    assert "Broadcast" not in get_executed_plan(
        joins.join_lookup(df, large_lookup, ["id"])
    )


def test_salted_join_without_skew_reuses_lookup_partitioning(spark, uncoalesced):
    df = spark.range(20_000).select((col("id") * 3).alias("key"))
    joined = joins.salted_join(df, df.groupBy("key").count(), ["key"])
    assert get_executed_plan(joined).count("hashpartitioning") == 2
