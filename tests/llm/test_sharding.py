import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from farelake.llm import queries
from farelake.llm.sharding import SlotMap
from tests.llm.corpora import (
    collect_multiset,
    assert_preserves_extra_columns,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
    texts_by_id,
)

DUPLICATE_TEXT = generate_text("copied", 30)


@pytest.fixture(scope="module")
def docs(spark):
    texts = (
        DUPLICATE_TEXT if n % 3 == 0 else generate_text(n // 2, 5 + n // 2 % 50)
        for n in range(6000)
    )
    return table(spark, make_document_rows(texts))


def get_shard_loads(slot_map, slot_bytes):
    loads = Counter()
    for slot, size in slot_bytes.items():
        loads[slot_map.owners[slot]] += size
    return [loads[shard] for shard in range(slot_map.shards)]


def test_shards_are_balanced_despite_hot_key(spark, docs):
    slot_map = SlotMap.plan(docs, 10)
    assert slot_map == SlotMap.plan(docs.repartition(7), 10)
    loads, shards_by_text = Counter(), {}
    for row in slot_map.assign(docs).collect():
        loads[row.shard] += len(row.text.encode()) + 16
        shards_by_text.setdefault(row.text, set()).add(row.shard)
    assert sorted(loads) == list(range(10)) and max(loads.values()) < 1.005 * min(
        loads.values()
    )
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} == {
        DUPLICATE_TEXT
    }


@pytest.mark.parametrize("shards", [7, 10, 11, 20])
def test_rebalancing_keeps_data_movement_near_minimum(docs, shards):
    before = SlotMap.plan(docs, 10)
    slot_bytes = before.slot_bytes(docs)
    after = before.rebalanced(slot_bytes, shards)
    total_bytes = sum(slot_bytes.values())
    loads = get_shard_loads(after, slot_bytes)
    moved_slots = (
        slot for slot in slot_bytes if before.owners[slot] != after.owners[slot]
    )
    moved_bytes = sum(slot_bytes[slot] for slot in moved_slots)
    assert after.version == 2 and max(loads) - min(loads) <= 0.01 * total_bytes / shards
    assert moved_bytes <= 1.1 * total_bytes * abs(shards - 10) / max(shards, 10)


def test_rebalancing_isolates_oversized_slot():
    slot_bytes = {0: 1000} | dict.fromkeys(range(1, 41), 10)
    after = SlotMap(1, 3, (0,) * 41, ()).rebalanced(slot_bytes)
    assert sorted(get_shard_loads(after, slot_bytes)) == [200, 200, 1000]


def test_saved_versions_are_retained_and_immutable(spark, docs, tmp_path):
    first = SlotMap.plan(docs, 4)
    second = first.rebalanced(first.slot_bytes(docs), 5)
    for slot_map in (first, second):
        slot_map.save(spark, str(tmp_path))
    assert SlotMap.load(spark, str(tmp_path)) == second
    assert SlotMap.load(spark, str(tmp_path), version=1) == first
    with pytest.raises(AnalysisException):
        first.save(spark, str(tmp_path))


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = table(spark, make_edge_case_rows())
    path = str(tmp_path / "shards")
    slot_map = SlotMap.plan(docs, 3)
    slot_map.write(docs, path)
    assert collect_multiset(spark.read.parquet(path)) == collect_multiset(
        slot_map.assign(docs)
    )
    assert collect_multiset(
        spark.read.parquet(path).select(*docs.columns)
    ) == collect_multiset(docs)
    assert_preserves_extra_columns(lambda df: SlotMap.plan(df, 3).assign(df), docs)


def test_empty_input_distributes_slots_evenly(spark):
    slot_map = SlotMap.plan(table(spark, []), 4, slots=16)
    assert Counter(slot_map.owners) == dict.fromkeys(range(4), 4)
    assert slot_map.assign(table(spark, [])).collect() == []
    assert slot_map.rebalanced({}).owners == slot_map.owners


def test_report_assigns_contiguous_row_numbers_per_shard(spark, medium_data):
    texts = texts_by_id(spark, medium_data)
    report = queries.shard_report(spark, medium_data).collect()
    assert sorted(row[:3] for row in report) == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    shards = [[row for row in report if row.shard == shard] for shard in range(40)]
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows))) for rows in shards
    )
    loads = [sum(row.size for row in rows) for rows in shards]
    assert sum(map(len, shards)) == len(texts) and max(loads) < 1.01 * min(loads)
