"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is checkpointed to Parquet on shared storage and read back by the next, so
losing an executor only recomputes part of one stage. All stages except the last return the
``documents`` schema.

Every stage accepts nulls in any column, texts of any length and duplicate rows. Extra columns pass
through until the packing stage, regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from farelake.llm.corpus import (
    nest_row,
    read_corpus_table,
    unnest_row,
    checkpoint_to_storage,
)
from farelake.llm.jaccard_join import drop_near_duplicates
from farelake.llm.markov import RandomnessModel, labelled_samples
from farelake.llm.mixing import mix_sources
from farelake.llm.packing import pack_documents
from farelake.llm.quality_classifier import classify, train_classifier
from farelake.llm.queries import cycling_weights, training_labels
from farelake.llm.secret_scan import redact_secrets


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    model = train_classifier(docs, training_labels(spark, sf_dir))
    scored_df = classify(nest_row(docs, text=col("text")), model)
    return unnest_row(scored_df.filter(col("predicted") == 1))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over 5-word shingles.

    Keeps the first row of each near-duplicate group and all rows that contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``.

    All rows are kept, including those with null text.
    """
    redacted_df = redact_secrets(docs, RandomnessModel.fit(labelled_samples(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to approximate the source weights. Drops rows with no words."""
    return mix_sources(docs, cycling_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into sequences. Upsampled copies never share a sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return packed chunks. ``sf_dir`` holds ``documents`` and ``labels``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
