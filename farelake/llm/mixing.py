"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Per-source sampling rates and rank cutoffs are computed on a projection without the text, then
joined back to derive each document's copy count. Only duplicate rows are shuffled with their text,
to give each its own hash. All steps are DataFrame operations, and none collects all sources, or all
documents of one source, into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.functions.hashing import SEED, row_hash
from farelake.llm.corpus import (
    nest_row,
    unnest_row,
    checkpoint_to_storage,
    text_or_empty,
)
from farelake.llm.expressions import word_count
from farelake.operators.joins import join_lookup
from farelake.operators.ordering import number_rows, with_running_totals

# Inclusion probabilities are clamped to this range to keep the odds finite.
_ALMOST_NEVER, _ALMOST_ALWAYS = 1e-12, 1 - 1e-12


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    importance: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` to each document.

    A budget of ``share`` times the total word count is allocated to sources according to
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources.

    Each document gets one copy for every full pass over its source that fits in the target. The
    remainder is sampled: inclusion probability is proportional to ``importance`` (default: size),
    and documents are ranked by random odds divided by inclusion odds. The sample size is fixed in
    words: the lowest ranks get one extra copy until the source is as close to its target as
    possible, within half a document.

    A null source is treated as a regular source. Sources without a positive weight and texts
    without words get no copies. Each row has its own random draw, even if its id and text are
    duplicated. The result depends only on the input values and ``seed``. See the package
    documentation for how extra columns and empty tables are handled.
    """
    rows = nest_row(
        docs,
        source=struct(col("source").cast("string").alias("name")),
        size=word_count(text_or_empty()),
        draw=row_hash(["doc_id", "text"], seed),
        **({} if importance is None else {"given": importance.cast("double")}),
    ).withColumn(
        "importance", _non_negative(col("size" if importance is None else "given"))
    )
    doc_stats = checkpoint_to_storage(
        rows.select("source", "size", "draw", "importance")
    )
    targets = checkpoint_to_storage(
        _compute_source_targets(doc_stats, weights, share, max_copies)
    )
    rows, doc_stats = _rehash_duplicates(rows, doc_stats)
    source_plan = checkpoint_to_storage(
        targets.join(_compute_rank_cutoffs(doc_stats, targets), "source", "left")
    )
    is_sampled = coalesce(_sampling_rank() <= col("cutoff"), lit(False))
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("int")).otherwise(0)
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unnest_row(
        join_lookup(rows, source_plan, ["source"]),
        **output_cols,
        copies=copies.cast("int"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each document unchanged, repeated ``copies`` times as computed by ``plan_mix``."""
    nested = docs.withColumn("_document", struct("*"))
    plan = plan_mix(nested, weights, **options)
    return plan.select(inline(array_repeat("_document", "copies")))


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, split into ``whole`` copies and a ``remainder`` in words.

    This is a water-filling allocation. Sources reach their caps in order of cap / weight. Capping
    each prefix of that order implies a words-per-weight rate for the remaining sources, and the
    maximum of those rates is the one that applies.
    """
    weight = col("weight")
    size = col("source_size")
    weights_by_source = weights.groupBy(
        struct(col("source").cast("string").alias("name")).alias("source")
    )
    sources = (
        doc_stats.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum(expr("size * importance")).alias("mass"),
        )
        .join(weights_by_source.agg(F.sum("weight").alias("weight")), "source", "left")
        .withColumns({"weight": _non_negative(weight), "cap": max_copies * size})
    )
    order = [try_divide("cap", weight).asc_nulls_last(), "source"]
    cumulative = checkpoint_to_storage(
        with_running_totals(sources, {"caps": col("cap"), "weights": weight}, order)
    )
    remaining_words = col("caps_overall") / max_copies * share - (
        col("caps") - col("cap")
    )
    remaining_weight = col("weights_overall") - col("weights") + weight
    words_per_weight = (
        cumulative.filter(weight > 0)
        .agg(F.max(try_divide(remaining_words, remaining_weight)))
        .first()[0]
    )
    return (
        cumulative.withColumn(
            "target", least("cap", weight * (words_per_weight or 0.0))
        )
        .select("source", "source_size", "mass", "target")
        .withColumn("whole", zeroifnull(floor(try_divide("target", size))))
        .withColumn("remainder", col("target") - col("whole") * size)
    )


def _rehash_duplicates(
    rows: DataFrame, doc_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate ``draw`` values in both tables so those rows are sampled independently.

    Rows with the same draw are numbered in content order. Ties between identical rows are broken
    by partition id, which spreads a large group across many tasks.
    """
    duplicate_draws = checkpoint_to_storage(
        doc_stats.groupBy("draw").count().filter(col("count") > 1)
    )
    if duplicate_draws.isEmpty():
        return rows, doc_stats
    order_cols = {
        "content": xxhash64(col("row").cast("string")),
        "part": spark_partition_id(),
    }
    duplicates = join_lookup(rows, duplicate_draws, ["draw"]).withColumns(order_cols)
    numbered = number_rows(duplicates, "copy", list(order_cols), ["draw"])
    rehashed = numbered.withColumn("draw", xxhash64("draw", "copy"))

    def replace_duplicates(df: DataFrame) -> DataFrame:
        unique_rows = join_lookup(df, duplicate_draws, ["draw"], "left").filter(
            isnull("count")
        )
        return unique_rows.select(df.columns).union(rehashed.select(df.columns))

    return replace_duplicates(rows), checkpoint_to_storage(
        replace_duplicates(doc_stats)
    )


def _compute_rank_cutoffs(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the highest rank per source whose inclusion moves the source closer to its target."""
    candidates = (
        join_lookup(doc_stats, targets, ["source"])
        .filter((col("size") > 0) & (col("remainder") > 0))
        .groupBy("source", "remainder", _sampling_rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    ranked = with_running_totals(
        candidates, {"words": col("size")}, ["rank"], ["source"]
    )
    sampled = ranked.filter(col("words") - col("size") / 2 <= col("remainder"))
    return sampled.groupBy("source").agg(F.max("rank").alias("cutoff"))


def _sampling_rank() -> Column:
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2**52
    inclusion_prob = try_divide(col("remainder") * col("importance"), "mass")
    inclusion_prob = least(
        greatest(inclusion_prob, lit(_ALMOST_NEVER)), lit(_ALMOST_ALWAYS)
    )
    return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))


def _non_negative(value: Column) -> Column:
    """Cast to double, replacing null, negative and non-finite values with 0."""
    value = value.cast("double")
    return when((value > 0) & (value < float("inf")), value).otherwise(0.0)
