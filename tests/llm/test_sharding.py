"""Shards hold every row once, equally many each, in an order that only the seed decides."""

from collections import Counter

import pytest

from ledgerspark.llm import queries, sharding

SCHEMA = "doc_id long, text string, shard string, `SLOT` int"


@pytest.fixture(scope="module")
def rows():
    out = [(i, None if i % 50 == 0 else f"é{i} " * (i % 40), "s", 1) for i in range(500)]
    return out + [(7, "twice", "s", 1)] * 2 + [(None, None, None, None)] * 3 + [(501, "long " * 50000, "s", 1)]


def order(df):
    return [(r.shard, r.slot, r.doc_id, r.text) for r in df.orderBy("shard", "slot").collect()]


def test_shards_hold_every_row_once(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.sharded_documents(spark, str(tmp_path)).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 1) for r in rows)
    assert Counter((r.doc_id, r["size"]) for r in got) == want
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}


@pytest.mark.parametrize("copies", [sharding.COPIES, 2])
def test_order_depends_on_the_seed_alone(spark, rows, tmp_path, monkeypatch, copies):
    """Also where rows with very many copies are made anew from their number."""
    monkeypatch.setattr(sharding, "COPIES", copies)
    frame = spark.createDataFrame(rows, SCHEMA)
    one = order(sharding.write_shards(frame, f"{tmp_path}/a", bucket_bytes=9000))
    assert Counter(r[2:] for r in one) == Counter(r[:2] for r in rows)
    assert one == order(sharding.write_shards(frame.repartition(5), f"{tmp_path}/b", bucket_bytes=9000))
    other = order(sharding.write_shards(frame, f"{tmp_path}/c", bucket_bytes=9000, seed=1))
    assert sum(a == b for a, b in zip(one, other)) < 50
    # Neighbours in the table are no neighbours in the shards.
    ids = [r[2] for r in one]
    assert sum(None not in (a, b) and abs(a - b) == 1 for a, b in zip(ids, ids[1:])) < 20


def test_no_rows(spark, tmp_path):
    assert sharding.write_shards(spark.createDataFrame([], SCHEMA), f"{tmp_path}/a").count() == 0
