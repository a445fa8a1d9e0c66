"""Shared helpers for corpus operators: input tables, document identity and checkpointing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from farelake.session import configured
from farelake.sources.storage import join_path, stage_as_parquet

MAX_POSITION = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table with all its columns."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def nest_row(input_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, then add ``extra_cols``."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return input_df.select(struct("*").alias("row"), *aliased_cols)


def unnest_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``nest_row`` and append ``result_cols``, replacing input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols),
        *(column.alias(name) for name, column in result_cols.items()),
    )


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col).cast("string"), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, used to identify exact duplicates."""
    return unhex(sha2(text_or_empty(), 256))


def place() -> Column:
    """Return a document's sort position in the corpus: its ``doc_id``, with nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_POSITION))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``digest``, lowest ``place`` and a unique ``node`` ID.

    Duplicates are combined map-side, before the shuffle. IDs are only stable once the result is
    materialized.
    """
    return (
        docs.groupBy(text_digest().alias("digest"))
        .agg(F.min(place()).alias("place"), first(text_or_empty()).alias("text"))
        .withColumn("node", monotonically_increasing_id())
    )


def sample_by_hash(rows: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows with the lowest 64-bit ``hash_col``.

    Rows far above the expected hash threshold are filtered out first. Otherwise every task would
    send ``sample_size`` rows.
    """
    fraction = (2 * sample_size + 100) / max(rows.count(), 1)
    candidates_df = (
        rows if fraction >= 1 else rows.filter(hash_col < int(fraction * 2**64) - 2**63)
    )
    return candidates_df.orderBy(hash_col).limit(sample_size)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and let Spark clean up its shuffle files.

    Downstream steps survive executor loss, and local disks hold only one step's shuffle files at a
    time.
    """
    spark = rows.sparkSession
    with (
        configured(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        configured(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        return stage_as_parquet(rows)
