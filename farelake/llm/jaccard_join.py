"""Exact Jaccard similarity self-join and near-duplicate grouping of documents on word shingles.

Each document is represented by its set of shingles after lower-casing A-Z; a text shorter than the
shingle size forms one shingle. Two documents link if ``100 * intersection >= percent * union``. A
null text or one without words has an empty set and never links, even to its exact duplicates. Links
depend only on text, not ids, and each is verified against the actual words. See ``pigeonhole`` for
the signature scheme.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from farelake.functions.rows import sum_or_zero
from farelake.llm.arrays import rebatch_by_key, concat_ranges, find_runs
from farelake.llm.components import connected_components, with_component
from farelake.llm.corpus import (
    MAX_POSITION,
    nest_row,
    distinct_texts,
    place,
    unnest_row,
    checkpoint_to_storage,
    text_digest,
    text_or_empty,
)
from farelake.llm.expressions import WORD
from farelake.llm.pigeonhole import (
    BAND_BITS,
    OTHER_BAND,
    POSTING_DTYPE,
    SignatureScheme,
    meets_whole_segment,
    overlap,
)
from farelake.llm.sieve import count_shared, filter_shared_keys
from farelake.operators.frames import union_all
from farelake.operators.joins import join_lookup, salted_join

# Approximate bytes per word, including the space. Only used to choose the bucket count in ``sieve``.
_WORD_BYTES = 6


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return all similar pairs of distinct texts (``doc_id``, ``other_id``, ``common``, ``union``).

    Each text is identified by its smallest id, or null if it has none. The output is quadratic in
    the size of a near-duplicate group; ``near_duplicate_groups`` avoids enumerating every pair.
    """
    index = _Index.build(docs, SignatureScheme(shingle_words, percent))
    singletons = index.circles.withColumn("component", col("node"))
    links = index.verify(index.pairs(singletons, singletons))
    for side in "ab":
        positions = index.texts.select(
            col("node").alias(side), col("place").alias(f"place_{side}")
        )
        links = links.join(positions, side)
    return links.select(
        _position_to_id(least("place_a", "place_b")).alias("doc_id"),
        _position_to_id(greatest("place_a", "place_b")).alias("other_id"),
        "common",
        "union",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``n_shingles`` (shingle set size) and ``component_id`` (smallest id in the component).

    ``component_id`` is null if no member has an id. Duplicate rows all get the same result. See the
    package docstring for the handling of extra columns and empty tables.
    """
    scheme = SignatureScheme(shingle_words, percent)
    groups = _Index.build(docs, scheme).groups(size=_set_size(scheme))
    rows = salted_join(
        nest_row(docs, digest=text_digest(), own=place()), groups, ["digest"]
    )
    first_position = when(col("size") > 0, col("first.place")).otherwise(col("own"))
    return unnest_row(
        rows,
        n_shingles=col("size").cast("bigint"),
        component_id=_position_to_id(first_position),
    )


def with_clusters(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``cluster``, the digest of the group's canonical text, even for groups without ids."""
    groups = _Index.build(docs, SignatureScheme(shingle_words, percent)).groups()
    digest_mapping = groups.select("digest", col("first.digest").alias("first"))
    duplicates = checkpoint_to_storage(
        digest_mapping.filter(col("digest") != col("first"))
    )
    rows = join_lookup(
        nest_row(docs, digest=text_digest()), duplicates, ["digest"], "left"
    )
    return unnest_row(rows, cluster=F.hex(coalesce("first", "digest")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate each group to the row with the smallest id, and keep all rows without words.

    Null ids sort last. Ties are broken by the lowest text digest, then arbitrarily.
    """
    index = _Index.build(docs, SignatureScheme(shingle_words, percent))
    groups = index.groups(has_words=col("text").rlike(WORD))
    canonical = groups.filter(col("has_words") & (col("digest") == col("first.digest")))
    dedup_keys = ["digest", "place"]
    rows = nest_row(docs, digest=text_digest(), place=place()).dropDuplicates(
        dedup_keys
    )
    deduplicated = unnest_row(
        rows.join(canonical.select("first.*"), dedup_keys, "left_semi")
    )
    return deduplicated.union(docs.filter(~text_or_empty().rlike(WORD)))


@dataclass(frozen=True)
class _Index:
    """An index of distinct ``texts``, candidates (``suspects``) and leader groups (``circles``).

    A leader group is the union of the probed posting lists that share a leader. Each set belongs to
    only a few groups regardless of its signature count, and any two sets matched by a probe share
    a group.
    """

    scheme: SignatureScheme
    texts: DataFrame
    suspects: DataFrame
    circles: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, scheme: SignatureScheme) -> "_Index":
        texts = checkpoint_to_storage(
            distinct_texts(docs).withColumn("bytes", octet_length("text"))
        )
        candidates = checkpoint_to_storage(_find_candidates(texts, scheme))
        expected_postings = 2 * _total(candidates, col("size"))
        postings = checkpoint_to_storage(
            filter_shared_keys(
                candidates,
                scheme.posting_records,
                POSTING_DTYPE,
                expected_postings,
                meets_whole_segment,
            )
        )
        members = _leader_group_members(
            postings, checkpoint_to_storage(_allocate_probes(postings, scheme))
        )
        schema = (
            f"{members.schema.toDDL()}, size int, linked boolean, sketch array<bigint>"
        )
        leader_pairs = _with_texts(members, candidates, "leader", "node")
        leader_groups = checkpoint_to_storage(
            leader_pairs.mapInArrow(partial(_verify_against_leaders, scheme), schema)
        )
        return cls(scheme, texts, candidates, leader_groups)

    def groups(self, **extra_columns: Column) -> DataFrame:
        """Return each text's ``digest``, ``extra_columns`` and canonical ``first`` (place, digest).

        Links to leaders connect a near-duplicate group in linear time. Only sets left outside their
        leader's component need to be compared with the rest of their leader group.
        """
        leader_links = (
            self.circles.filter("linked").select("node", "leader").toDF("a", "b")
        )
        components = connected_components(leader_links)
        assigned = checkpoint_to_storage(with_component(self.circles, components))
        leader_components = assigned.filter(col("node") == col("leader")).select(
            "leader", "component"
        )
        unmatched = assigned.join(
            leader_components, ["leader", "component"], "left_anti"
        )
        bridges = self.verify(self.pairs(assigned, unmatched))
        if not bridges.isEmpty():
            components = connected_components(
                bridges.select("a", "b").union(components)
            )
        members = checkpoint_to_storage(
            with_component(
                self.texts.withColumns(extra_columns).drop("text"), components
            )
        )
        canonical = members.groupBy("component").agg(
            F.min(struct("place", "digest")).alias("first")
        )
        return salted_join(members, canonical, ["component"]).select(
            "digest", *extra_columns, "first"
        )

    def pairs(self, members: DataFrame, queries: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs in each leader group whose larger set probes."""
        attributes = struct("size", "node", "component", "probing", "sketch")
        # A probing query joins to all members; a non-probing query joins only to probing members.
        probing = col("probing")
        probe_flag = explode(when(probing, lit([True, False])).otherwise(lit([True])))
        left = members.select(
            "leader", probe_flag.alias("guest_probes"), attributes.alias("x")
        )
        right = queries.select(
            "leader", probing.alias("guest_probes"), attributes.alias("y")
        )
        x, y = col("x"), col("y")
        conditions = (
            large.probing
            & (small.size <= large.size)
            & self.scheme.may_link(small, large)
            for small, large in ((x, y), (y, x))
        )
        is_candidate = (x.component != y.component) & or_(*conditions)
        endpoints = least(x.node, y.node).alias("a"), greatest(x.node, y.node).alias(
            "b"
        )
        joined = salted_join(left, right, ["leader", "guest_probes"])
        return joined.filter(is_candidate).select(*endpoints).distinct()

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with exact ``common`` and ``union`` sizes."""
        overlaps = _with_texts(pairs, self.suspects, "a", "b").mapInArrow(
            partial(_compute_overlaps, self.scheme),
            "a bigint, b bigint, common bigint, union bigint",
        )
        return checkpoint_to_storage(
            overlaps.filter(self.scheme.reaches(col("common"), col("union")))
        )


def _find_candidates(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return candidate texts and the ``bands`` in which they share enough segments with other sets.

    Each unshared (``lone``) segment implies a difference from every other set. This prunes most
    texts before deletion neighbourhoods are needed. Only texts that pass at their band's maximum
    size are shingled again and checked at their actual ``size``.
    """
    estimated_words = _total(texts, col("bytes")) // _WORD_BYTES
    expected_segments = 3 * (100 - scheme.percent) * estimated_words // scheme.percent
    shared = count_shared(
        texts.select("node", "text"), scheme.segment_records, expected_segments
    )
    node = shiftright("owner", BAND_BITS)
    band = (col("owner") % 2**BAND_BITS).cast("int")
    num_unshared = scheme.segment_count(col("band")) - col("count")
    bands_per_text = (
        shared.withColumns({"node": node, "band": band})
        .groupBy("node")
        .agg(collect_list(struct("band", num_unshared.alias("lone"))).alias("bands"))
    )

    def filter_candidates(
        df: DataFrame, get_size: Callable[[Column], Column]
    ) -> DataFrame:
        bands = F.filter(
            "bands", lambda b: scheme.may_have_partner(get_size(b.band), b.band, b.lone)
        )
        return df.withColumn("bands", bands).filter(size("bands") > 0)

    # Checkpoint before joining the texts so that both shuffles are never on disk at the same time.
    prefiltered = checkpoint_to_storage(
        filter_candidates(bands_per_text, scheme.band_top)
    )
    with_sizes = texts.join(prefiltered, "node").withColumn("size", _set_size(scheme))
    return filter_candidates(with_sizes, lambda _: col("size")).select(
        "node", "size", "text", "bands"
    )


def _allocate_probes(postings: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return the ``key`` and ``leader`` of each posting list that a set must probe.

    The leader is the list's member with the fewest unshared segments. Each segment has two probe
    levels (``demand``): level 1 reads the list of identical segments, and level 2 reads those one
    token larger or smaller. A level's cost is the cumulative length of the lists read. Each set
    skips its most expensive probes, so boilerplate and empty segments are rarely probed.
    """
    # Pack into one bigint, as Spark would sort all postings to find the minimum of a struct.
    leader_sort_key = shiftleft(col("lone").cast("bigint"), 32) + F.hash("node")
    list_stats = postings.groupBy("key").agg(
        count("*").alias("length"), min_by("node", leader_sort_key).alias("leader")
    )
    key, probe_level = col("key"), col("demand")
    lookups = (
        postings.filter(col("segment") != OTHER_BAND)
        .withColumn(
            "demand", explode(when(key % 2 == 0, lit([1, 2])).otherwise(lit([2])))
        )
        .withColumn("key", key.bitwiseXOR(probe_level - 1))
    )
    num_matches = zeroifnull("length") - (probe_level == 1).cast("int")
    return (
        salted_join(lookups, list_stats, ["key"], "left")
        # Keep one level 2 row even without matches, since skipping level 1 also skips level 2.
        .filter((num_matches > 0) | (key % 2 != 0))
        .select(
            "node",
            "key",
            "leader",
            "segment",
            "demand",
            "spare",
            num_matches.alias("others"),
        )
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_select_cheapest_probes, "node bigint, key bigint, leader bigint")
    )


def _select_cheapest_probes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lookups that have matches, skipping each node's ``spare`` most expensive probes."""
    for batch in rebatch_by_key(batches, "node"):
        node, segment, probe_level, skip_budget, num_matches = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("node", "segment", "demand", "spare", "others")
        )
        node_idx = np.repeat(*find_runs(node))
        probe_keys, inverse = np.unique(
            node_idx << 32 | segment << 1 | probe_level - 1, return_inverse=True
        )
        costs = np.bincount(inverse, num_matches)
        probe_nodes = probe_keys >> 32
        level1_idx = np.flatnonzero(np.diff(probe_keys >> 1) == 0)
        costs[level1_idx + 1] += costs[level1_idx]
        cost_ranks = np.empty_like(probe_keys)
        cost_ranks[np.lexsort([probe_keys ^ 1, -costs, probe_nodes])] = concat_ranges(
            1, find_runs(probe_nodes)[1]
        )
        yield batch.select(["node", "key", "leader"]).filter(
            (cost_ranks[inverse] > skip_budget) & (num_matches > 0)
        )


def _leader_group_members(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """For each ``leader``, return the nodes that probe its lists or are indexed in a probed one."""
    indexed = salted_join(postings, probes.select("key", "leader").distinct(), ["key"])
    memberships = (
        df.select("leader", "node", lit(df is probes).alias("probing"))
        for df in (probes, indexed)
    )
    return (
        union_all(memberships)
        .groupBy("leader", "node")
        .agg(F.max("probing").alias("probing"))
    )


def _with_texts(df: DataFrame, candidates: DataFrame, *node_cols: str) -> DataFrame:
    """Join in the text for each node column, relying on Spark to split skewed partitions."""
    for node_col in node_cols:
        text = col("text").cast("binary").alias(f"{node_col}_text")
        df = df.join(candidates.select(col("node").alias(node_col), text), node_col)
    return df


def _position_to_id(position: Column) -> Column:
    return when(position != MAX_POSITION, position)


def _total(df: DataFrame, column: Column) -> int:
    return df.agg(sum_or_zero(column)).first()[0]


def _set_size(scheme: SignatureScheme) -> Column:
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(tokens) for tokens in scheme.token_sets(texts)], pa.int32()
        )

    # Mark the UDF nondeterministic so that filtering on its result doesn't evaluate it twice.
    return arrow_udf(count_shingles, "int").asNondeterministic()("text")


def _verify_against_leaders(
    scheme: SignatureScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each set against its leader and compute a sketch sized for that leader.

    Only sets whose hashed shingles meet the threshold are rechecked against the actual words.
    """

    def meets_threshold(common: int, union: int) -> bool:
        return 100 * common >= scheme.percent * union

    for batch in batches:
        sizes, links, sketches = [], [], []
        tokens = _tokens_by_node(scheme, batch, "leader", "node")
        for i, pair in enumerate(
            zip(batch["leader"].to_pylist(), batch["node"].to_pylist())
        ):
            leader_tokens, node_tokens = (tokens[node] for node in pair)
            sizes.append(len(node_tokens))
            sketches.append(scheme.sketch(node_tokens, len(leader_tokens)))
            texts = (batch[name][i].as_py() for name in ("leader_text", "node_text"))
            links.append(
                leader_tokens is node_tokens
                or (
                    meets_threshold(*overlap(leader_tokens, node_tokens))
                    and meets_threshold(*scheme.exact_overlap(*texts))
                )
            )
        input_columns = {name: batch[name] for name in ("leader", "node", "probing")}
        result_columns = {
            "size": pa.array(sizes, pa.int32()),
            "linked": links,
            "sketch": sketches,
        }
        yield pa.record_batch(input_columns | result_columns)


def _tokens_by_node(
    scheme: SignatureScheme, batch: pa.RecordBatch, *node_cols: str
) -> dict[int, np.ndarray]:
    """Map each node in ``node_cols`` to its token set, tokenizing each distinct node only once."""
    tokens = {}
    for node_col in node_cols:
        row_by_node = {
            node: i
            for i, node in enumerate(batch[node_col].to_pylist())
            if node not in tokens
        }
        texts = batch[f"{node_col}_text"].take(
            pa.array(row_by_node.values(), pa.int64())
        )
        tokens.update(zip(row_by_node, scheme.token_sets(texts)))
    return tokens


def _compute_overlaps(
    scheme: SignatureScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        pairs = zip(batch["a_text"], batch["b_text"])
        common, union = zip(
            *(scheme.exact_overlap(a.as_py(), b.as_py()) for a, b in pairs)
        )
        yield pa.record_batch(
            {"a": batch["a"], "b": batch["b"], "common": common, "union": union}
        )
