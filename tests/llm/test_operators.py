"""The text operators on small tables that hold nulls, empty texts, repeated rows and ids, and
extra columns whose names clash with the operators' own. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from ledgerspark.llm import (archives, exact_dedup, fingerprints, language, mixing, near_dedup,
                             packing, quality, queries, repeats, scoring, suffixes)
from ledgerspark.llm.common import keep_rows, pick
from ledgerspark.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, row_id string, kept int, `TEXT` string"


def made_up(rng, words, stems=("ba", "ke", "lo", "mi", "su", "ta")):
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage = made_up(rng, 80)
    out = [made_up(rng, rng.randint(1, 300)) for _ in range(40)]
    out += out[:4] + [out[5] + " end"] + [f"{made_up(rng, 9)}\n{passage} {made_up(rng, 9)}" for _ in range(5)]
    return out + [None, None, "", " \t\n", "İ? İ, Aİ!! é? ²?", "x" * 900, "É¡ 中文 \x00 \x1c !", made_up(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "r", 1, "T") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[2], None, "s1", None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_row(df):
    rows = df.collect()
    assert len({r.row_id for r in rows}) == len(rows)
    return rows


def test_exact_duplicates(docs, empty):
    rows = by_row(exact_dedup.exact_duplicates(docs, block_bytes=64))
    groups = defaultdict(list)
    for r in rows:
        groups[r.text_sha256].append(r)
    want = Counter(hashlib.sha256((r[1] or "").encode()).hexdigest() for r in docs.collect())
    assert Counter(r.text_sha256 for r in rows) == want
    for group in groups.values():
        best = max((r.doc_id for r in group if r.doc_id is not None), default=None)
        assert sum(r.kept for r in group) == 1
        assert all(r.keep_id == best and r.group_size == len(group) for r in group)
        assert next(r for r in group if r.kept).doc_id == best
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert keep_rows(docs, exact_dedup.exact_duplicates(docs).where("kept")).columns == docs.columns


def test_row_numbers_outlast_a_change_of_cores(spark, docs, tmp_path):
    """The number of cores Spark sees, which decides how small files are cut, changes between two jobs."""
    docs.toDF(*"abcdefg").selectExpr("a as doc_id", "b as text").repartition(3).write.parquet(str(tmp_path / "docs"))
    table = spark.read.parquet(str(tmp_path / "docs"))
    cores, cost = "spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes"
    spark.conf.set(cost, "1")
    try:
        numbers = []
        for number in (2, 7):
            spark.conf.set(cores, number)
            numbers.append(Counter((r.row_id, r.doc_id) for r in pick(spark.read.parquet(str(tmp_path / "docs")), doc_id="doc_id").collect()))
        assert numbers[0] == numbers[1]
        found = exact_dedup.exact_duplicates(table, block_bytes=64).where("kept").checkpoint()
        spark.conf.set(cores, 1)
        assert keep_rows(table, found).count() == len({r.text or "" for r in table.collect()})
    finally:
        spark.conf.unset(cores)
        spark.conf.unset(cost)


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = by_row(near_dedup.near_duplicates(docs))
    root = {r.row_id: r.row_id for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in rows:
        for b in rows:
            if ((a.fingerprint ^ b.fingerprint) & (2 ** 64 - 1)).bit_count() <= 2:
                root[find(a.row_id)] = find(b.row_id)
    least = defaultdict(list)
    for r in rows:
        least[find(r.row_id)].append(r.doc_id)
    for r in rows:
        assert r.component_id == min((i for i in least[find(r.row_id)] if i is not None), default=None)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_mix_reaches_targets(docs, empty):
    rows = by_row(mixing.mix_sources(docs, block_words=8))
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(words - target) <= 8 for (_, target), words in taken.items())
    assert sum(taken.values()) == pytest.approx(sum(r["size"] for r in rows), abs=8)
    assert rows == by_row(mixing.mix_sources(docs, block_words=8))
    mixed = mixing.take_mix(docs, mixing.mix_sources(docs, block_words=8)).collect()
    assert sum(len(re.findall(mixing.WORD, r[1])) for r in mixed) == sum(taken.values())
    assert mixing.mix_sources(empty).count() == 0


def test_small_source_reaches_its_limit_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SHARD", 10)
    rows = [(i, "word " * 10, "small") for i in range(100)] + [(i, "word " * 50, "large") for i in range(100, 900)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                               lambda sources: [1.0] * len(sources)).collect()
    small = [r for r in mixed if r.source_size == 1000]
    assert small[0].target == 3000 and all(r.taken <= 30 for r in small)
    assert sum(r.taken for r in small) == pytest.approx(3000, abs=mixing.BLOCK_WORDS)


def test_sources_smaller_than_a_block_reach_their_targets(spark):
    rows = [(i, "word " * n, source) for i, (n, source) in enumerate([(20, "a"), (15, "b"), (30, "c")])]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in mixed) and sum(r.taken for r in mixed) == 65


def test_sainte_lague_gives_highest_quotients():
    rng = random.Random(1)
    for _ in range(100):
        votes, seats = [rng.randint(0, 40) for _ in range(rng.randint(1, 7))], rng.randint(0, 50)
        want = [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            want[max(range(len(votes)), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats).tolist() == want


def test_packing_holds_every_token_once(docs, empty, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, path, capacity=256).collect()
    tokenizer, pieces, places = Tokenizer.from_file(path), defaultdict(set), defaultdict(set)
    for r in rows:
        pieces[r.doc_id].add((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].add((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert pieces[i] == {(k, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes()))
                             for k, s in enumerate(range(0, len(ids), 256))}
    for taken in places.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(map(len, places.values())) == len(rows)
    assert packing.pack(empty, path).count() == 0


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_BYTES, 2000, 0])
def test_repeats_match_all_windows(docs, empty, group_bytes):
    """Also where some or all anchors have too many segments to sort in one task."""
    rows = by_row(repeats.remove_repeats(docs, window=100, group_bytes=group_bytes))
    data = [(r[1] or "").encode() for r in docs.collect()]
    seen = Counter(t[i:i + 100] for t in data for i in range(len(t) - 99))
    want = Counter()
    for t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 99):
            if seen[t[i:i + 100]] > 1:
                gone[i:i + 100] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[np.frombuffer(t, np.uint8)[~gone].tobytes(), len(t), int(gone.sum()), runs] += 1
    assert Counter((bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in rows) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_suffix_arrays():
    rng = random.Random(2)
    for _ in range(300):
        text = bytes(rng.randint(1, rng.choice([1, 2, 200])) for _ in range(rng.randint(0, 50))) * 2 + b"\0"
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(np.frombuffer(text, np.uint8), order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def test_scores_are_probabilities_and_beat_unigrams(spark, docs, empty):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["a bb ccc", "de eeee ffff"]) for _ in range(60)), i % 5 == 2) for i in range(60)]
    got = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, out boolean"), "out").collect()
    assert all(r.n_tokens == 181 and r.score < 0 for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    odd = by_row(scoring.score_texts(docs.toDF(*"abcdefg").selectExpr(
        "a as doc_id", "b as text", "a % 3 = 0 as out"), "out"))
    assert len(odd) == docs.count() and min(r.n_tokens for r in odd) == 1
    assert scoring.score_texts(empty.toDF(*"abcdefg").selectExpr("a doc_id", "b text", "true out"), "out").count() == 0


def test_long_words_are_contexts(spark):
    rng = random.Random(6)
    follows = {f"context{i}": f"follower{i}" for i in range(40)}
    rows = [(i, " ".join(f"{w} {follows[w]}" for w in rng.choices(list(follows), k=50)), i % 5 == 2) for i in range(60)]
    got = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, out boolean"), "out").collect()
    # Every second word follows from the one before it, so it costs next to nothing.
    assert all(r.score > 0.6 * r.base_score for r in got)


def test_scores_do_not_depend_on_shards(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, made_up(rng, 200), i % 5 == 2) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    one = {r.doc_id: r for r in scoring.score_texts(frame, "out").collect()}
    monkeypatch.setattr(scoring, "SHARD_BYTES", 10_000)
    for r in scoring.score_texts(frame, "out").collect():
        assert (r.n_known, r.train_tokens) == (one[r.doc_id].n_known, one[r.doc_id].train_tokens)
        assert r.score == pytest.approx(one[r.doc_id].score, rel=0.01)


def test_context_sums_are_counted_over_all_shards():
    sent = [([3, 5, 9], [10, 1, 0]), ([5, 7], [100, 2]), ([3], [7])]  # unlike each other, as shards can be
    frame = pd.DataFrame({"shard": range(3), "owner": 0, "message": [
        scoring._packed(np.array(contexts, np.uint64), np.array(tables)) for contexts, tables in sent]})
    got = [scoring._unpacked(m)[0].tolist() for m in scoring._summed(frame)["message"]]
    assert got == [[17, 101, 0], [101, 2], [17]]


def test_predictive_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 40, 200)
    word, context = np.arange(200) // 2, np.arange(200) % 2
    tables, parent, single = np.ones(200, np.int64), np.ones(100, np.int64), np.zeros(100, np.int64)
    whole = (100, 200, 100)
    for _ in range(scoring.SWEEPS):
        opened = np.bincount(context, tables)
        tables, customers, parent = scoring.reseat(word, counts, tables, single, parent, opened[context], whole, rng)
        whole = (100, customers.sum(), parent.sum())
        seen, opened = np.bincount(context, counts), np.bincount(context, tables)
        chance = scoring.probabilities(counts - scoring.DISCOUNT * tables, (customers - scoring.DISCOUNT * parent)[word],
                                       seen[context], opened[context], whole)
        unknown = scoring.probabilities(np.zeros(2), np.zeros(2), seen, opened, whole)
        assert np.bincount(context, chance) + unknown == pytest.approx([1, 1])


def test_archives_read_back(spark, empty, tmp_path):
    html = ["<p>\r\n\r\nWARC/1.1\r\n</p>", "", None, "é\n", "é\n", "\r\n", "x" * 70000]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nb", h) for i, h in enumerate(html * 2)], "page_id int, url string, html string")
    archives.write_archives(pages, str(tmp_path / "a"))
    rows = archives.resolve_revisits(archives.read_archives(spark, str(tmp_path / "a"))).collect()
    first = {}
    for i, h in enumerate(html * 2):
        first.setdefault(h or "", i)
    assert len(rows) == len(html) * 2
    for r in rows:
        text = (html * 2)[int(r.page_id)] or ""
        keeps = first[text] == int(r.page_id)
        assert r.payload_bytes == len(text.encode()) and r.refers_to == (None if keeps else str(first[text]))
        assert r.record_type == ("response" if keeps else "revisit")
    archives.write_archives(empty.toDF(*"abcdefg"), str(tmp_path / "b"), id_col="a", url_col="b", html_col="c")
    assert archives.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_fingerprints(spark, docs, empty):
    rows = by_row(fingerprints.fingerprints_under_edit(docs))
    ordered = sorted(((r[0] is not None, r[0] or 0, r[1] or "") for r in docs.collect()))
    assert len(rows) == len(ordered)
    assert len({r.fingerprint for r in rows if r.n_chars == 0}) == 1
    long = [r for r in rows if r.n_chars > 600]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long])
    assert fingerprints.fingerprints_under_edit(empty).count() == 0
    base = int("0f" * 16, 16)
    prints = spark.createDataFrame([(f"{base ^ (1 << b) ^ (1 << 2 * b):032x}",) for b in range(60)] + [(None,)], "fingerprint string")
    found = fingerprints.find_within(spark.createDataFrame([(f"{base:032x}",)], "fingerprint string"), prints, 2)
    assert found.count() == 60


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(5)
    texts = [made_up(rng, rng.choice([0, 1, 40])) for _ in range(50)] + [None, "", "é" * 9]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rows in (frame, frame.limit(1)):
        got = fingerprints.fingerprints_under_edit(rows.repartition(7)).collect()
        whole = [t or "" for t in texts[:rows.count()]]
        assert sorted(r.doc_id for r in got) == list(range(len(whole)))
        for r in got:
            text, following = whole[r.doc_id], whole[(r.doc_id + 1) % len(whole)]
            quarter = len(text) // 4
            changed = text[:len(text) - quarter] + following[:quarter]
            assert r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
            assert r.edited_fingerprint == fingerprints.fingerprint(changed).tobytes().hex()


def test_near_fingerprints_match_all_pairs(spark, tmp_path):
    rng = random.Random(8)
    long = made_up(rng, 300)
    texts = [f"{long} {made_up(rng, 5)}" if i % 3 else made_up(rng, 50) for i in range(60)] + [None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    prints = [fingerprints.fingerprint(t or "") for t in texts]

    def close(one):
        apart = {p.tobytes().hex(): int(np.bitwise_count(p ^ one).sum()) for p in prints}
        return sorted((bits, p) for p, bits in apart.items() if bits <= 3)

    own = spark.createDataFrame([(p.tobytes().hex(),) for p in prints], "fingerprint string")
    found = fingerprints.find_within(own, own).collect()
    assert sorted((r.fingerprint, r.bits, r.found) for r in found) == sorted(
        (p, *other) for p, one in {p.tobytes().hex(): p for p in prints}.items() for other in close(one))
    rows = queries.document_fingerprints(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and any(r.near_found for r in rows)
    for r in rows:
        others = [found for found in close(prints[r.doc_id]) if found[0]]
        asks = r.doc_id % 20 == 0
        assert r.near_found == (len(others) if asks else None)
        assert r.nearest == (others[0][1] if asks and others else None)


def test_languages_and_quality_on_held_out_rows(spark, docs, empty):
    rng = random.Random(4)
    stems = {"aa": ("ba", "ke", "lo"), "bb": ("str", "ung", "ein"), "cc": ("oux", "eau", "é")}
    rows = [(i, made_up(rng, 40, stems[lang]), lang) for i, lang in enumerate(list(stems) * 60)]
    frame = spark.createDataFrame(rows + [(999, None, "aa"), (998, "12 ² ½ Ⅷ !", None)], "doc_id long, text string, lang string")
    model = language.train_languages(frame.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language.predict_languages(frame, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and got[999].lang_pred == got[998].lang_pred == "und"
    assert language.predict_languages(docs, language.train_languages(empty)).where("lang_pred <> 'und'").count() == 0
    marked = [(i, made_up(rng, 60) if i % 3 else "$$ ".join(made_up(rng, 60).split())) for i in range(300)]
    frame = spark.createDataFrame(marked, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.score_quality(frame, quality.train_quality(frame, labels.where("doc_id % 4 <> 2"))).collect()
    held = [r.predicted == int(r.doc_id % 3 > 0) for r in scored if r.doc_id % 4 == 2]
    assert np.mean(held) > 0.95
    none = quality.train_quality(docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
