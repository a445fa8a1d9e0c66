"""Deduplicate byte substrings across a corpus using sharded suffix arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from farelake.llm.arrays import find_runs
from farelake.llm.corpus import unnest_row, text_or_empty
from farelake.llm.passages import (
    ByteSequence,
    SearchConfig,
    merge_spans,
    with_repeats,
    remove_spans,
)
from farelake.llm.suffix_sort import rank_suffixes

ANCHOR_BYTES = 32
SHARD_BYTES = 2**19

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_TYPE = pa.struct({"spans": _SPANS_TYPE, "kept": pa.binary()})


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that has an earlier occurrence.

    Texts are read as UTF-8. Occurrences are ordered by document id, then by start offset.
    Substrings never cross document boundaries and are matched against the original input. Adds
    ``removed_spans`` (merged [start, end) byte ranges) and ``kept_bytes``. A removed span may split
    a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null ids sort
    last. Rows with the same id and text count as one document and get the same result; different
    texts that share an id are ordered by hash. See the package docstring for how extra columns and
    empty tables are handled.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def deduplicate(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        results = []
        for text, matches in zip(texts, repeats):
            data = text.as_py()
            spans = merge_spans(matches.as_py(), len(data), min_bytes)
            results.append((spans, remove_spans(data, spans)))
        return pa.array(results, _RESULT_TYPE)

    config = SearchConfig(
        ByteSequence,
        min_bytes,
        min(ANCHOR_BYTES, min_bytes // 2),
        SHARD_BYTES,
        _find_repeats,
    )
    result_col = deduplicate(text_or_empty("row.text").cast("binary"), "repeats")
    result_df = with_repeats(docs, config).withColumn("outcome", result_col)
    return unnest_row(
        result_df, removed_spans=col("outcome.spans"), kept_bytes=col("outcome.kept")
    )


def _find_repeats(shard: pa.RecordBatch, units: ByteSequence, width: int) -> np.ndarray:
    """Return a mask of the windows that have an earlier occurrence.

    Suffixes that share a ``width``-byte prefix are contiguous in the suffix array. All but the
    earliest in each run are duplicates.
    """
    starts, passage_ids = units.windows(width)
    _, group_sizes = find_runs(shard["key"].to_numpy())
    anchor_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    ranks = rank_suffixes(units.data, starts, anchor_ids[passage_ids], width)
    earliest_starts = np.full(len(starts), len(units.data))
    np.minimum.at(earliest_starts, ranks, starts)
    return earliest_starts[ranks] < starts
