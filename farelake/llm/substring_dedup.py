"""Deduplicate word sequences across a corpus using one FM-index per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from farelake.llm.arrays import concat_ranges, word_bounds, word_codes
from farelake.llm.corpus import unnest_row, text_or_empty
from farelake.llm.fm_index import FMIndex
from farelake.llm.passages import (
    SearchConfig,
    WordSequence,
    merge_spans,
    with_repeats,
    remove_spans,
)

ANCHOR_WORDS = 6
SHARD_BYTES = 2**21

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {"words": pa.int64(), "spans": _SPANS_TYPE, "kept": pa.binary()}
)


def remove_repeated_words(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document
    id, then by start offset. Windows never cross document boundaries and are matched against the
    original input. Adds ``n_words``, ``removed_spans`` (merged [start, end) word ranges) and
    ``kept_text``, which preserves the whitespace after each remaining word.

    Null text is treated as empty, and texts with fewer than ``min_words`` words are unchanged. Null
    ids sort last. Rows with the same id and text count as one document and get the same result;
    different texts that share an id are ordered by hash. See the package docstring for how extra
    columns and empty tables are handled.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def deduplicate(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        pairs = zip(texts, repeats)
        return pa.array(
            [
                _remove_repeats(t.as_py(), matches.as_py(), min_words)
                for t, matches in pairs
            ],
            _RESULT_TYPE,
        )

    config = SearchConfig(
        WordSequence,
        min_words,
        min(ANCHOR_WORDS, min_words // 2),
        SHARD_BYTES,
        _find_repeats,
    )
    result_col = deduplicate(text_or_empty("row.text").cast("binary"), "repeats")
    return unnest_row(
        with_repeats(docs, config).withColumn("outcome", result_col),
        n_words=col("outcome.words"),
        removed_spans=col("outcome.spans"),
        kept_text=col("outcome.kept").cast("string"),
    )


def _find_repeats(shard: pa.RecordBatch, units: WordSequence, width: int) -> np.ndarray:
    """Return a mask of the windows that have an earlier occurrence.

    Indexes the first occurrence of each distinct passage, then queries the index with all passages.
    """
    codes = word_codes(units.data, units.starts, units.ends)
    token_ids = codes.indices.to_numpy().astype(np.int64) + 1
    _, first_indices = np.unique(
        shard["content"].dictionary_encode().indices, return_index=True
    )
    lengths = np.diff(units.bounds)[first_indices] + 1
    source_positions = concat_ranges(units.bounds[first_indices], lengths)
    text = token_ids.take(source_positions, mode="clip").astype(np.int32)
    text[np.cumsum(lengths) - 1] = 0

    starts, ends = FMIndex(text, source_positions).long_matches(
        token_ids, units.bounds, width
    )
    is_repeat = np.zeros(len(token_ids), bool)
    is_repeat[concat_ranges(starts, ends - starts - width + 1)] = True
    return is_repeat[units.windows(width)[0]]


def _remove_repeats(
    text: bytes, repeats: list[dict] | None, width: int
) -> tuple[int, list, bytes]:
    n_words = len(text.split())
    spans = merge_spans(repeats, n_words, width)
    if spans:
        starts, _ = word_bounds(np.frombuffer(text, np.uint8), np.array([0]))
        text = remove_spans(
            text, np.append(starts, len(text))[np.array(spans)].tolist()
        )
    return n_words, spans, text
