"""Ranks and running totals for groups of any size.

Unlike a plain window, these operators avoid shuffling an entire group or table to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from farelake.functions.hashing import row_hash
from farelake.session import get_parallelism
from farelake.sources.storage import checkpoint_dataframe

COPIES_PER_TASK = 1_000_000
FREQUENT_ROW_THRESHOLD = 0.001


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running sum as ``NAME`` and its group total as ``NAME_overall``.

    Rows are range-partitioned by the sort order, so a skewed group spans many partitions. Each is
    summed independently and offset by the totals of the preceding partitions. Range boundaries are
    sampled, so the data is checkpointed to keep partitions consistent across readers and retries.
    """
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*partition_by, *order_by).withColumns(
            {"_group": struct(lit(0), *partition_by), "_slice": spark_partition_id()}
        )
    )
    partition_key = ["_group", "_slice"]
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_key)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *partition_key,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: zeroifnull(f"_before_{name}")
        + zeroifnull(F.sum(measure).over(running_window))
        for name, measure in measures.items()
    }
    return (
        partitioned.join(offsets, partition_key)
        .withColumns(running_totals)
        .drop(*partition_key, *(f"_before_{name}" for name in measures))
    )


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, and the group size as ``{output_column}_overall``."""
    return with_running_totals(df, {output_column: lit(1)}, order_by, partition_by)


def top_n_per_group(
    df: DataFrame,
    limit: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``rank``.

    Spark applies the limit within each input partition, so skewed groups are pruned before the
    shuffle.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def top_n_rows(
    df: DataFrame, limit: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``position`` column, without a full shuffle."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def number_duplicates(df: DataFrame, output_column: str) -> DataFrame:
    """Distinguish duplicate rows by numbering them from 1 in ``output_column``.

    Duplicates are aggregated to counts before the shuffle and exploded again after it. Heavily
    duplicated rows are exploded across multiple tasks.
    """
    duplicate_count = col("_copies")
    chunk_start = col("_first")
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", explode(sequence(lit(1), duplicate_count, lit(COPIES_PER_TASK)))
    )
    skewed_chunks = chunks.filter(duplicate_count > COPIES_PER_TASK).repartition(
        get_parallelism(df.sparkSession), *df.columns, chunk_start
    )
    row_numbers = sequence(
        chunk_start, least(duplicate_count, chunk_start + (COPIES_PER_TASK - 1))
    )
    return (
        chunks.filter(duplicate_count <= COPIES_PER_TASK)
        .unionByName(skewed_chunks)
        .select(*df.columns, explode(row_numbers).alias(output_column))
    )


def number_frequent_duplicates(df: DataFrame, output_column: str) -> DataFrame:
    """Apply ``number_duplicates`` to rows with relative frequency above ``FREQUENT_ROW_THRESHOLD``.

    The rest, nearly all rows, get 1 and are not shuffled. A fixed-size sketch finds candidates and
    exact counts confirm them, so the result is independent of the physical data layout.
    """
    hash_expr = row_hash(df.columns)
    (candidates,) = (
        df.select(hash_expr.alias("hash"))
        .freqItems(["hash"], FREQUENT_ROW_THRESHOLD)
        .first()
    )
    counts = dict(
        df.groupBy(when(hash_expr.isin(candidates), hash_expr)).count().collect()
    )
    threshold = max(FREQUENT_ROW_THRESHOLD * sum(counts.values()), 1)
    frequent_hashes = [
        value
        for value, count in counts.items()
        if value is not None and count > threshold
    ]
    if not frequent_hashes:
        return df.withColumn(output_column, lit(1).cast("bigint"))
    infrequent_rows = df.filter(~hash_expr.isin(frequent_hashes)).withColumn(
        output_column, lit(1).cast("bigint")
    )
    return infrequent_rows.unionByName(
        number_duplicates(df.filter(hash_expr.isin(frequent_hashes)), output_column)
    )
