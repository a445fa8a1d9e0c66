"""Pack documents into training sequences using best-fit decreasing bin packing with conflicts.

Documents are split only if they exceed the sequence capacity. The pieces are hash-partitioned into
pools of a fixed expected size, regardless of source or cluster, and each pool is packed by one
task. The text is excluded from that shuffle.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    first,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from farelake.functions.hashing import row_hash
from farelake.functions.rows import evaluate_once
from farelake.llm.arrays import word_split_offsets
from farelake.llm.corpus import checkpoint_to_storage, text_digest, text_or_empty
from farelake.llm.expressions import let
from farelake.operators.joins import MAX_SALTS, find_hot_keys, salted_join
from farelake.operators.ordering import number_duplicates
from farelake.session import get_shuffle_partitions

CAPACITY = 2048
PIECES_PER_POOL = 4096

_KEY_COLUMNS = ["doc_id", "digest", "source", "cluster", "copy", "piece"]


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_sources: int = 4,
    cluster: Column | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` words, without dropping any words.

    A sequence contains at most ``max_sources`` sources and at most one piece per duplicate
    ``cluster``. If ``cluster`` is omitted or null, the text digest is used, so exact duplicates
    never share a sequence.

    Returns one row per piece: ``doc_id``, ``source``, ``copy`` (1-based, to distinguish duplicate
    rows), ``piece`` (0-based), ``n_words``, ``sequence_id``, ``offset`` (in words, within the
    sequence) and ``text``. Concatenating a document's pieces reproduces its text.

    Null texts and texts without words produce no pieces. Null ids are preserved, and a null source
    is treated as a regular source. Other columns are dropped, and empty input gives an empty
    result. Ties are broken by value, so the output is deterministic.
    """
    if capacity < 1 or max_sources < 1:
        raise ValueError("A sequence needs room for at least one word and one source")
    cluster_key = (
        text_digest() if cluster is None else cluster.cast("string").cast("binary")
    )
    doc_sizes = docs.select(
        "doc_id",
        col("source").cast("string"),
        text_digest().alias("digest"),
        xxhash64(coalesce(cluster_key, text_digest())).alias("cluster"),
        _piece_boundaries(text_or_empty(), capacity)["size"].alias("size"),
    )
    rows = number_duplicates(
        checkpoint_to_storage(doc_sizes).filter(col("size") > 0), "copy"
    )
    starts = sequence(lit(0), col("size") - 1, lit(capacity))
    pieces = checkpoint_to_storage(
        rows.select("*", posexplode(starts).alias("piece", "start")).select(
            *_KEY_COLUMNS,
            least(col("size") - col("start"), lit(capacity)).alias("n_words"),
        )
    )
    num_pools = pieces.count() // PIECES_PER_POOL + 1
    pooled = pieces.withColumn("pool", pmod(row_hash(_KEY_COLUMNS), lit(num_pools)))
    schema = f"{pooled.schema.toDDL()}, sequence_id bigint, offset bigint"
    packed = pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity, max_sources), schema
    )
    return _with_piece_texts(checkpoint_to_storage(packed), docs, capacity).select(
        "doc_id", "source", "copy", "piece", "n_words", "sequence_id", "offset", "text"
    )


def assemble_sequences(pieces: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Return one row per packed sequence, with ordered ``doc_ids``, ``n_words`` and ``text``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "text")))
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        F.sum("n_words").alias("n_words"),
        array_join(sorted_pieces["text"], separator).alias("text"),
    )


@dataclass
class _Bin:
    """A sequence being packed, with bitmaps of the sources and clusters it contains."""

    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class OpenBins:
    """Bins indexed by remaining capacity, with a bitmap for finding the next larger capacity."""

    def __init__(self, capacity: int, max_sources: int):
        self.capacity = capacity
        self.max_sources = max_sources
        self.by_room: dict[int, list[_Bin]] = {}
        self.rooms = self.opened = 0

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Add a piece to the best-fitting compatible bin and return (bin number, offset).

        ``source`` and ``cluster`` are bit masks.
        """
        best_bin = self._take_tightest(size, source, cluster)
        if best_bin is None:
            best_bin = _Bin(self.opened, self.capacity)
            self.opened += 1
        offset = self.capacity - best_bin.room
        best_bin.room -= size
        best_bin.sources |= source
        best_bin.clusters |= cluster
        self.by_room.setdefault(best_bin.room, []).append(best_bin)
        self.rooms |= 1 << best_bin.room
        return best_bin.number, offset

    def _take_tightest(self, free_space: int, source: int, cluster: int) -> _Bin | None:
        while fit_mask := self.rooms >> free_space:
            free_space += (fit_mask & -fit_mask).bit_length() - 1
            bins = self.by_room[free_space]
            for i, candidate in enumerate(bins):
                if candidate.clusters & cluster:
                    continue
                if (candidate.sources | source).bit_count() <= self.max_sources:
                    if len(bins) == 1:
                        self.rooms ^= 1 << free_space
                    return bins.pop(i)
            free_space += 1
        return None


def _pack_pool(pool: pa.Table, capacity: int, max_sources: int) -> pa.Table:
    pool = pool.sort_by(
        [("n_words", "descending"), *((name, "ascending") for name in _KEY_COLUMNS)]
    )
    sizes, sources, clusters = (
        pool[name].to_pylist() for name in ("n_words", "source", "cluster")
    )
    source_bits = {
        source: 1 << bit for bit, source in enumerate(dict.fromkeys(sources))
    }
    repeated_clusters = (
        cluster for cluster, count in Counter(clusters).items() if count > 1
    )
    cluster_bits = {cluster: 1 << bit for bit, cluster in enumerate(repeated_clusters)}

    def pack(priority_clusters: set[int]) -> tuple[int, list[tuple[int, int]]]:
        bins = OpenBins(capacity, max_sources)
        placements = [None] * len(pool)
        for i in sorted(
            range(len(pool)), key=lambda i: clusters[i] not in priority_clusters
        ):
            masks = source_bits[sources[i]], cluster_bits.get(clusters[i], 0)
            placements[i] = bins.place(sizes[i], *masks)
        return bins.opened, placements

    # Short near-duplicates placed last may each open a bin, so pack them first if that saves bins.
    text_counts = Counter(
        cluster for cluster, _ in set(zip(clusters, pool["digest"].to_pylist()))
    )
    near_dup_clusters = {cluster for cluster, count in text_counts.items() if count > 1}
    packings = (
        [pack(set()), pack(near_dup_clusters)] if near_dup_clusters else [pack(set())]
    )
    _, placements = min(packings, key=lambda packing: packing[0])
    base_id = pool["pool"][0].as_py() << 24
    pool = pool.append_column(
        "sequence_id", [[base_id + bin_id for bin_id, _ in placements]]
    )
    return pool.append_column("offset", [[offset for _, offset in placements]])


def _with_piece_texts(pieces: DataFrame, docs: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``text``.

    The join reuses the partitioning from text deduplication, so texts are shuffled only once. Hot
    keys (texts with more than one task's share of the pieces) use a salted join to mitigate skew,
    which shuffles those texts again.
    """
    key = xxhash64("digest")
    text_key = xxhash64(text_digest())
    hot_keys = find_hot_keys(
        pieces, key, min(get_shuffle_partitions(docs.sparkSession), MAX_SALTS)
    )
    joined = pieces.filter(~key.isin(hot_keys)).join(
        _piece_texts(docs, capacity), "digest"
    )
    if hot_keys:
        hot_texts = _piece_texts(docs.filter(text_key.isin(hot_keys)), capacity)
        joined = joined.unionByName(
            salted_join(pieces.filter(key.isin(hot_keys)), hot_texts, ["digest"])
        )
    return joined.withColumn("text", get("parts", col("piece")))


def _piece_texts(docs: DataFrame, capacity: int) -> DataFrame:
    """Split each distinct text into ``parts``, one per piece, preserving all whitespace."""
    guaranteed_to_fit = octet_length(text_or_empty()) <= 2 * capacity
    split_offsets = _piece_boundaries(
        when(guaranteed_to_fit, "").otherwise(text_or_empty()), capacity
    )["cuts"]
    texts = (
        docs.select(text_digest(), text_or_empty(), split_offsets)
        .toDF("digest", "whole", "cuts")
        .groupBy("digest")
        .agg(*(first(name).alias(name) for name in ("whole", "cuts")))
    )
    starts = array_prepend("cuts", 0)
    ends = array_append("cuts", octet_length("whole"))

    def split_bytes(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    split_parts = let(col("whole").cast("binary"), split_bytes)
    parts = when(F.size("cuts") == 0, array("whole")).otherwise(split_parts)
    return texts.select("digest", evaluate_once(parts=parts))


def _piece_boundaries(text: Column, capacity: int) -> Column:
    """Return a struct of the word count (``size``) and byte offsets between pieces (``cuts``)."""

    def compute_boundaries(texts: pa.Array) -> pa.Array:
        return word_split_offsets(texts, capacity)

    return arrow_udf(compute_boundaries, "size bigint, cuts array<int>")(text)
