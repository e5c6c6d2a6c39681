"""Phrases, their counts and scores against plain Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from ledgerspark.llm import counting_filters as filters
from ledgerspark.llm import phrases, queries
from ledgerspark.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, words int, `A` string"


def by_hand(rows, min_count=100, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 100 * f[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], start=1):
            out[lang, rank] = (phrase.decode(), -a, l, r, n[lang], -score)
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    common = "a b C d é f g h".split()

    def text():
        words = []
        for _ in range(rng.randint(0, 120)):
            words += rng.choice([["New", "york", "City"], ["one,", "two"], ["x\x1cy"], [rng.choice(common)],
                                 [rng.choice(common)], [f"w{rng.random()}"], ["in", "the", "middle", "of", "it"]])
        return "".join(w + rng.choice("  \t \n.") for w in words)
    out = [(text(), rng.choice(["en", "en", "en", "de", None])) for _ in range(400)]
    return out + out[:3] + [(None, "en"), ("", None), (" \n", "fr"), ("Long run " * 20000, "en"), ("z" * 300000, "en")]


def found(df):
    return {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect()}


def test_phrases_match_plain_python(spark, texts, tmp_path):
    rows = [(i, t, lang, 1, "x") for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    want = by_hand(texts)
    assert len(want) > 50 and len({lang for lang, _ in want}) == 3
    assert found(queries.document_phrases(spark, str(tmp_path))) == want


def test_many_parts_and_steps(spark, texts, monkeypatch):
    """As on a large corpus: filters are cut finer in several steps, merged whenever a few phrases are held."""
    monkeypatch.setattr(phrases, "PART_WORDS", 300)
    monkeypatch.setattr(phrases, "STEP_BITS", 3)
    monkeypatch.setattr(phrases, "MERGE_ENTRIES", 20)
    frame = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(texts[:300])], SCHEMA)
    assert found(phrases.mine_phrases(frame.repartition(6), min_count=20, top=30)) == by_hand(texts[:300], 20, 30)


def test_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(1, "a b", "en", 1, "x")], SCHEMA)).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 13, 22, 32])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    for length in (3, 5):
        sizes, step = filters.widths(length, bits), min(3, filters.leading(length, bits))
        words = rng.integers(0, 1 << bits, (2000, length)) % rng.choice([3, 1 << bits], (2000, 1))
        want = Counter({phrase: 2 * times for phrase, times in Counter(map(tuple, words.tolist())).items()})
        want[tuple(words[0].tolist())] += 1000
        entries = filters.count(filters.pack(list(words.T), bits))
        more = filters.pack([np.full(1000, w) for w in words[0]], bits)
        got, short = Counter(), Counter()
        for part, own in filters.split(filters.merge([entries, entries, filters.count(more)]), sizes, step):
            own = filters.decode(filters.encode(own, sizes, step), sizes, step)
            assert ((own[0][0] >> np.uint64(sizes[0] - step)) == part).all()
            got.update(dict(zip(map(tuple, filters.unpack(own[0], length, bits).tolist()), own[1].tolist())))
            columns, counts = filters.shorter(own, bits)
            found = list(map(tuple, filters.unpack(columns, length, bits)[:, :-1].tolist()))
            assert not short.keys() & set(found)  # phrases that share all but the last word are in one part
            short.update(dict(zip(found, counts.tolist())))
        assert got == want
        for phrase, times in want.items():
            short[phrase[:-1]] -= times
        assert not any(short.values())


def test_words_of_texts_are_gone_before_phrases_are_counted(spark, monkeypatch):
    tables = lambda: {done.parent for done in Path(shared_dir(spark).removeprefix("file:")).rglob("_SUCCESS")}
    before, columns, count = tables(), [], phrases.count_phrases

    def counted(*args):
        columns.extend(set(spark.read.parquet(str(t)).columns) for t in tables() - before)
        return count(*args)

    monkeypatch.setattr(phrases, "count_phrases", counted)
    docs = spark.createDataFrame([("one two three", "en")] * 120, "text string, lang string")
    assert [(r.phrase, r.a) for r in phrases.mine_phrases(docs).collect()] == [("one two three", 120)]
    assert columns and not any("words" in c for c in columns)
