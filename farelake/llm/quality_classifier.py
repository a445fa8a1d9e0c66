"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from farelake.functions.hashing import SEED
from farelake.llm.arrays import flatten_bytes
from farelake.llm.byte_cnn import ByteCNN, Chunks
from farelake.llm.corpus import sample_by_hash, checkpoint_to_storage, text_or_empty
from farelake.operators.frames import create_small_dataframe

THRESHOLD = 0.3


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 12_000,
    max_bytes: int = 48 * 2**20,
    steps: int = 800,
    seed: int = SEED,
) -> ByteCNN:
    """Train a model on the documents that have a 0/1 ``label_col`` value in ``labels``.

    Labels are joined on ``doc_id``, and the full text is the only feature. Examples are sampled in
    hash order, up to ``max_examples`` texts and ``max_bytes`` bytes, so training is reproducible.

    Null ids and null labels are ignored. Multiple labels for one id are averaged, and duplicate
    rows count once. With no training examples, the model scores every text 0.5.
    """
    targets = (
        labels.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(avg(col(label_col).cast("double")).alias("target"))
        .filter(col("target").between(0, 1))
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    labelled_df = checkpoint_to_storage(
        texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .distinct()
        .filter(col("bytes") <= max_bytes)
        .join(targets, "doc_id")
    )
    candidates = sample_by_hash(labelled_df, col("draw"), max_examples).collect()
    cumulative_bytes = accumulate(row.bytes for row in candidates)
    selected = [
        (row.draw, row.target)
        for row, size in zip(candidates, cumulative_bytes)
        if size <= max_bytes
    ]
    selected_df = broadcast(
        create_small_dataframe(
            docs.sparkSession, selected, "draw bigint, target double"
        )
    )
    sample = (
        texts.join(selected_df, "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    chunks = Chunks(*flatten_bytes(sample["text"].combine_chunks()))
    return ByteCNN.fit(chunks, sample["target"].to_numpy(), steps, seed)


def classify(
    docs: DataFrame, model: ByteCNN, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1 rounded to six decimals, and ``predicted``.

    ``predicted`` is 1 when ``score >= threshold``. Each text is scored in full without a shuffle,
    and long texts are processed a few chunks at a time. Null text is treated as empty. See the
    package docstring for how extra columns and empty tables are handled.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.round(model.probabilities(Chunks(*flatten_bytes(texts))), 6))

    scored_df = docs.withColumn("score", score(text_or_empty()))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
