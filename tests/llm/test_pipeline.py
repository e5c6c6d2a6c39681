"""The pipeline on small made-up corpora: with labels, without, and without documents."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.test_operators import made_up

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    good = [made_up(rng, rng.randint(30, 90)) for _ in range(160)]
    bad = ["$$ ".join(made_up(rng, 60).split()) for _ in range(80)]
    texts = good + bad + good[:10] + [good[11] + "!"] + [None, ""]
    return [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]


def run(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_bad_documents_and_copies_go(spark, corpus, tmp_path):
    rows = run(spark, str(tmp_path), corpus, [(i, int(i < 160), 0) for i in range(240)])
    ids = {r.doc_id for r in rows}
    assert len(ids & set(range(160, 240))) < 8 and len(ids & set(range(160))) > 120
    assert not any(i in ids and i + 240 in ids for i in range(10))  # of a text and its copy one stays
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096


def test_without_labels_nothing_is_rejected(spark, corpus, tmp_path):
    rows = run(spark, str(tmp_path), corpus, [])
    assert len({r.doc_id for r in rows} & set(range(240))) > 180


def test_without_documents(spark, tmp_path):
    assert run(spark, str(tmp_path), [], [(1, 1, 0)]) == []
