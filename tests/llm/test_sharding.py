"""Shards of nearly equal bytes: sizes, slots and equal texts."""

import random
from collections import defaultdict
from itertools import accumulate

from formtable.llm import sharding
from formtable.llm.sharding import document_shards, shard_by_bytes
from tests.llm.made_up import documents, odd_texts, prose


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    rows = [(i, prose(i // 3, 20 + i % 30)) for i in range(1500)]  # three copies of each text or near it
    got = shard_by_bytes(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted(rows)
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        size[r.shard] += len(r.text) + 1
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(8))
    assert max(size.values()) - min(size.values()) < 0.03 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_part_only_where_they_must(spark):
    hot = [(i, "the same text everywhere") for i in range(400)]
    rows = hot + [(1000 + i, prose(i, 5)) for i in range(800)]
    got = shard_by_bytes(documents(spark, rows), 4).collect()
    size, where = defaultdict(int), defaultdict(set)
    for r in got:
        size[r.shard] += len(r.text) + 1
        where[r.text].add(r.shard)
    assert max(size.values()) < 1.03 * min(size.values())
    assert {t for t, shards in where.items() if len(shards) > 1} <= {"the same text everywhere"}


def test_odd_rows_and_own_columns_survive(spark):
    got = shard_by_bytes(documents(spark, odd_texts()), 3)
    assert got.columns == ["doc_id", "text", "lang", "source", "size", "shard", "slot"]
    assert sorted(((r.doc_id, r.text, r.size) for r in got.collect()), key=repr) == sorted(
        ((i, t, -7) for i, t in odd_texts()), key=repr)


def test_empty_table(spark):
    assert shard_by_bytes(documents(spark, [])).count() == 0


def test_report_shards_whole_documents(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    dealt = []
    monkeypatch.setattr(sharding, "shard_by_bytes", lambda *a, **b: dealt.append(shard_by_bytes(*a, **b)) or dealt[-1])
    got = document_shards(spark, small_dir)
    assert dealt[0].drop("shard", "slot").columns == docs.columns
    want = docs.selectExpr("doc_id", "octet_length(text) + 1L", "crc32(text)")
    assert sorted(map(tuple, got.select("doc_id", "size", "text_crc32").collect())) == sorted(map(tuple, want.collect()))


def test_splitters_stand_where_a_plain_count_puts_them(spark):
    draw = random.Random(3)
    # Made-up keys that crowd into few prefixes; one row holds a tenth of all bytes.
    rows = [(f"{draw.choice(['00a', '00b', 'fff'])}{draw.getrandbits(180):045x}", draw.randrange(1, 200)) for _ in range(3000)]
    rows.append((f"7{0:047x}", sum(size for _, size in rows) // 9))
    found = sharding.find_splitters(spark.createDataFrame(rows, "key string, size long"), 7)
    total = sum(size for _, size in rows)
    assert len(found) == 6 and found == sorted(found)
    for i, splitter in enumerate(found, 1):
        off = abs(sum(size for key, size in rows if key < splitter) - total * i / 7)
        nearest = min(abs(below - total * i / 7) for below in accumulate((size for _, size in sorted(rows)), initial=0))
        assert off <= max(nearest, sharding.GROUP_TOLERANCE * total / 7)
