"""Reports that run each operator with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from farelake.llm.corpus import read_corpus_table, checkpoint_to_storage, text_or_empty
from farelake.llm.embedding_dedup import embedding_groups
from farelake.llm.expressions import WHITESPACE, total
from farelake.llm.jaccard_join import near_duplicate_groups, with_clusters
from farelake.llm.markov import RandomnessModel, labelled_samples
from farelake.llm.mixing import plan_mix
from farelake.llm.packing import pack_documents
from farelake.llm.quality_classifier import classify, train_classifier
from farelake.llm.quality_rules import BASE_RULES, apply_rules
from farelake.llm.secret_scan import find_secrets
from farelake.llm.sharding import SlotMap, record_bytes
from farelake.llm.substring_dedup import remove_repeated_words
from farelake.llm.suffix_dedup import remove_repeated_bytes
from farelake.operators.ordering import number_rows
from farelake.sources.storage import new_scratch_path

SHARDS = 40
WEIGHT_CYCLE = 3


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report removal counts and an output hash per document."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and report removal counts and an output hash per document."""
    normalized_text = trim(regexp_replace("kept_text", f"{WHITESPACE}+", " "))
    return remove_repeated_words(_read_documents(spark, data_dir), min_words=20).select(
        "doc_id",
        "n_words",
        total(transform("removed_spans", lambda span: span.end - span.start)).alias(
            "n_removed"
        ),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at 85% Jaccard similarity on 4-word shingles."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def embedding_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count and group at 0.98 cosine similarity within its label."""
    groups = embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return groups.select("vec_id", "n_links", "component_id", "kept", "audited_recall")


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, using a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    scored_df = classify(docs, train_classifier(docs, training_labels(spark, data_dir)))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, with flags for failing a base rule and passing all."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_rules(_read_documents(spark, data_dir), report=metric_names)
    base_failed = greatest(*(rule(evaluated_df) for rule in BASE_RULES.values()))
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a hash of the regex matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = _read_documents(spark, data_dir)
    regex_kinds = ("assign", "access", "hex")
    return find_secrets(docs, RandomnessModel.fit(labelled_samples(docs))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        sha2(format_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the size of the corpus."""
    docs = _read_documents(spark, data_dir, "source")
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix_df = plan_mix(docs, cycling_weights(docs))
    return mix_df.select("doc_id", "size", "source_size", "target", sampled_words)


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position (``slot``) in one of 40 shards balanced by byte size."""
    docs = _read_documents(spark, data_dir)
    slot_map_path = new_scratch_path(spark)
    SlotMap.plan(docs, SHARDS).save(spark, slot_map_path)
    assigned_df = (
        SlotMap.load(spark, slot_map_path)
        .assign(docs)
        .select(
            "doc_id",
            record_bytes().alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            "shard",
            "virtual_slot",
        )
    )
    sort_cols = ["virtual_slot", "doc_id", "text_crc32", "size"]
    return number_rows(
        checkpoint_to_storage(assigned_df), "position", sort_cols, ["shard"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        (col("position") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in a packed sequence of at most 2,048 words.

    No sequence contains two members of the same near-duplicate cluster (80% Jaccard similarity on
    5-word shingles).
    """
    docs = with_clusters(
        _read_documents(spark, data_dir, "source"), shingle_words=5, percent=80
    )
    return pack_documents(docs, cluster=col("cluster"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    numbered_df = number_rows(
        docs.select("source").distinct(), "number", [asc_nulls_last("source")]
    )
    return numbered_df.select(
        "source", ((col("number") - 1) % WEIGHT_CYCLE + 1).alias("weight")
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
