"""Language-model scores from a hierarchical Pitman-Yor process.

Every word has a restaurant for what follows it: its customers are the words seen there, and each
new table sends one customer on to the parent restaurant that all contexts share. A word's
probability mixes what its context, the whole word before it, has seen with what the parent expects.

Pairs of a word and its context are spread over shards by the word's hash. Texts are read once, in
blocks: a block asks each shard about its pairs and counts them in the same message. Shards seat
their pairs by Gibbs sampling; between sweeps Spark sums each context's tables over all shards.
Then shards answer, and blocks add up their texts' scores. Messages are compressed arrays.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import discard, pick, prepare, saved_at, stored, text_bytes
from ledgerspark.session import job_dir

DISCOUNT, STRENGTH = 0.75, 10.0
SWEEPS, SAMPLES = 5, 2  # of Gibbs sampling, and how many of the last are averaged
SHARD_BYTES = 16 * 1024 * 1024  # of text per shard

_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))


def tokens(text: bytes) -> np.ndarray:
    """A hash per word of ``text`` and 0 for its end.

    Words are runs of anything but ASCII white space, A-Z lower-cased.
    """
    data = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    hashes = np.zeros(len(starts) + 1, np.uint64)
    if len(starts):
        letters, place = _LOWER[data[inside]], np.arange(sizes.sum())
        first = np.cumsum(sizes) - sizes
        place -= np.repeat(first, sizes)
        found = np.add.reduceat(letters * _POWERS[place & 0xFFFF], first)
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes[:-1] = found ^ (found >> np.uint64(32))
    return hashes


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed message: first bytes of all numbers, then second ones, and so on,
    as the high bytes of counts are nearly all zero."""
    head = np.array([len(arrays), *[len(a) for a in arrays]], "<i8").tobytes()
    return zstandard.compress(head + b"".join(a.dtype.str.encode().ljust(4) for a in arrays)
                              + b"".join(
                                  np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays), 1)


def _unpacked(message: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(message)
    number = int(np.frombuffer(data, "<i8", 1)[0])
    sizes = np.frombuffer(data, "<i8", number, 8)
    at, out = 8 + 12 * number, []
    for i, size in enumerate(sizes):
        kind = np.dtype(data[8 + 8 * number + 4 * i:][:4].decode().strip())
        planes = np.frombuffer(data, np.uint8, size * kind.itemsize, at).reshape(kind.itemsize, size)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += size * kind.itemsize
    return out


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by ``customers`` who ask for one dish each way: the n-th opens a table with
    weight ``fresh`` against n - 1 - discount * tables for joining one.

    Customers are seated singly at first and then an eighth of those present at a time.
    """
    tables = np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    present = 1
    while len(left):
        coming = np.minimum(max(1, present // 8), customers[left] - present)
        chance = fresh[left] / (fresh[left] + present - discount * tables[left])
        tables[left] += rng.binomial(coming, np.clip(chance, 0, 1))
        present += max(1, present // 8)
        left = left[customers[left] > present]
    return np.minimum(tables, customers)


def reseat(word: np.ndarray, counts: np.ndarray, tables: np.ndarray, single: np.ndarray, parent: np.ndarray,
           opened: np.ndarray, whole: tuple[float, float, float],
           rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sweep of Gibbs sampling: new (tables per pair, customers and tables of the parent per word).

    ``counts`` are those of pairs of a word (numbered from 0) and a context, and ``opened`` the
    tables in all of the pair's context. Pairs seen once always have one table; they can be left
    out and counted per word in ``single``. ``whole`` has the words, customers and tables of the
    whole parent restaurant.
    """
    words, everyone, parents = whole
    customers = single + np.bincount(word, tables, len(single)).astype(np.int64)
    spread = (STRENGTH + DISCOUNT * parents) / (words + 1)
    parent = seat(customers, np.full(len(single), spread), DISCOUNT, rng)
    others = np.maximum(customers[word] - tables - DISCOUNT * parent[word], 0)
    expected = (others + spread) / (STRENGTH + everyone)
    tables = seat(counts, (STRENGTH + DISCOUNT * opened) * expected, DISCOUNT, rng)
    customers = single + np.bincount(word, tables, len(single)).astype(np.int64)
    return tables, customers, np.minimum(np.maximum(parent, 1), customers)


def probabilities(own: np.ndarray, above: np.ndarray, customers: np.ndarray, opened: np.ndarray,
                  whole: tuple[float, float, float]) -> np.ndarray:
    """Predictive probability of pairs in one sample: ``own`` and ``above`` are the discounted
    customers of the pair and of its word in the parent, ``customers`` and ``opened`` the
    customers and tables of its context."""
    words, everyone, parents = whole
    expected = (above + (STRENGTH + DISCOUNT * parents) / (words + 1)) / (STRENGTH + everyone)
    return (own + (STRENGTH + DISCOUNT * opened) * expected) / (STRENGTH + customers)


STATE = "shard long, message binary, owner array<long>, sums array<binary>, whole array<double>"


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Shards of sorted hashes, by their first bits, and where each shard's begin (and the last's end)."""
    shard = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    return shard[cuts[:-1]], cuts


def _state(shard: int, bits: int, arrays: list[np.ndarray], contexts: np.ndarray, sums: list[np.ndarray],
           whole: list[float]) -> pd.DataFrame:
    """A shard's row: its arrays, and what it adds to the sums of contexts, for the shards that own them."""
    owner, cuts = _places(contexts, bits) if len(contexts) else (np.zeros(0, np.int64), [])
    parts = [_packed(contexts[a:b], *[np.asarray(s[a:b], np.int64) for s in sums]) for a, b in zip(cuts, cuts[1:])]
    return pd.DataFrame({"shard": [shard], "message": [_packed(*arrays)], "owner": [owner], "sums": [parts],
                         "whole": [np.array(whole, float)]})


def _contexts(state: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *[_unpacked(m)[0] for m in state["sums"].iloc[0]]])


def _gathered(frame: pd.DataFrame, bits: int) -> pd.DataFrame:
    """A shard's distinct pairs with their counts, and where each block's pairs are among them.

    ``sums`` are the customers and the distinct words of each context here, and for each sample
    the tables that sampling adds, still none.
    """
    frame = frame.sort_values("block")
    asked = [_unpacked(m) for m in frame["message"]]
    sizes = np.array([len(a[0]) for a in asked])
    # Hashes come as steps from the one before: a word's contexts are in order too.
    (words, word), (contexts, context) = [
        np.unique(np.concatenate([np.cumsum(a[i], dtype=np.uint64) for a in asked]), return_inverse=True) for i in (0, 1)]
    pairs, place = np.unique(word * len(contexts) + context, return_inverse=True)
    counts = np.bincount(place, np.concatenate([a[2] for a in asked])).astype(np.int64)
    word, context = pairs // len(contexts), pairs % len(contexts)
    seen = np.bincount(word, counts).astype(np.int64)
    distinct = np.bincount(context, counts > 0, len(contexts))
    steps = np.diff(place, prepend=0)  # small, as blocks send their pairs in order
    return _state(frame["shard"].iloc[0], bits,
                  [frame["block"].to_numpy(), sizes, steps.astype(np.int32), word.astype(np.int32),
                   context.astype(np.int32), counts],
                  contexts, [np.bincount(context, counts, len(contexts)), distinct,
                             *[np.zeros(len(contexts))] * SAMPLES],
                  [counts.sum(), (seen > 0).sum(), (counts > 0).sum(), (seen > 0).sum()])


def _summed(frame: pd.DataFrame) -> pd.DataFrame:
    """The sums over all shards of the contexts that one shard owns, for each shard that sent some."""
    parts = [_unpacked(m) for m in frame["message"]]
    place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)[1]
    sums = [np.bincount(place, np.concatenate(c)).astype(np.int64)[place] for c in list(zip(*parts))[1:]]
    cuts = np.cumsum([0, *[len(p[0]) for p in parts]])
    return frame.assign(message=[_packed(*[s[a:b] for s in sums]) for a, b in zip(cuts, cuts[1:])])


def _parts(states: DataFrame) -> DataFrame:
    return states.select("shard", F.inline(F.arrays_zip("owner", F.col("sums").alias("message"))))


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("owner").applyInPandas(_summed, "shard long, owner long, message binary")


def _whole(states: DataFrame) -> list[float]:
    """The sums over all shards of the few numbers in ``whole``."""
    rows = (states.select(F.posexplode("whole").alias("place", "value"))
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    return [r.value for r in sorted(rows, key=lambda r: r.place)]


def _sorted(totals: pd.DataFrame) -> list[np.ndarray]:
    """Sums of a shard's contexts in the order of their hashes."""
    return [np.concatenate(c) for c in zip(*[_unpacked(m) for m in totals.sort_values("owner")["message"]])]


def _started(state: pd.DataFrame, totals: pd.DataFrame, bits: int) -> pd.DataFrame:
    """What sampling needs of a shard: the pairs seen more than once, each with one table."""
    *_, word, context, counts = _unpacked(state["message"].iloc[0])
    contexts = _contexts(state)
    words = int(word.max()) + 1
    many = np.flatnonzero(counts > 1)
    single = np.bincount(word[counts == 1], minlength=words)
    used, context = np.unique(context[many], return_inverse=True)
    distinct = _sorted(totals)[1][used]
    seen = np.bincount(word, counts, words) > 0
    return _state(state["shard"].iloc[0], bits,
                  [word[many], context.astype(np.int32), counts[many], single, distinct,
                   np.ones(len(many), np.int64), seen.astype(np.int64)],
                  contexts[used], [np.zeros(len(used))], [])


def _swept(state: pd.DataFrame, totals: pd.DataFrame, bits: int, words: float, whole: list[float],
           sweep: int) -> pd.DataFrame:
    """A shard after one more sweep; ``sums`` are the tables of each context beyond one a pair."""
    shard = int(state["shard"].iloc[0])
    word, context, counts, single, distinct, tables, parent, *samples = _unpacked(state["message"].iloc[0])
    contexts = _contexts(state)
    opened = distinct + _sorted(totals)[0] if len(contexts) else distinct
    tables, customers, parent = reseat(word, counts, tables, single, parent, opened[context],
                                       (words, *whole[:2]), np.random.default_rng([shard, sweep]))
    if sweep >= SWEEPS - SAMPLES:
        samples += [tables, customers, parent]
    added = lambda t: np.bincount(context, t - 1, len(contexts))
    sums = [added(tables)]
    if sweep == SWEEPS - 1:
        sums = [np.zeros(len(contexts))] * 2 + [added(t) for t in samples[::3]]
    return _state(shard, bits, [word, context, counts, single, distinct, tables, parent, *samples], contexts, sums,
                  [customers.sum(), parent.sum()])


def _answers(states: pd.DataFrame, totals: pd.DataFrame, wholes: list[tuple[float, float, float]]) -> pd.DataFrame:
    """What a shard answers each block: how often each pair's word was seen, and the pair's
    probability averaged over samples."""
    gathered, sampled = states.sort_values("part")["message"]
    blocks, sizes, steps, word, context, counts = _unpacked(gathered)
    samples = _unpacked(sampled)[7:]
    customers, distinct, *added = _sorted(totals)
    chance = np.zeros(len(counts))
    for i, whole in enumerate(wholes):
        tables = np.minimum(counts, 1)
        tables[counts > 1] = samples[3 * i]
        above = samples[3 * i + 1] - DISCOUNT * samples[3 * i + 2]
        chance += probabilities(counts - DISCOUNT * tables, above[word], customers[context],
                                (distinct + added[i])[context], whole) / len(wholes)
    seen, chance = np.bincount(word, counts).astype(np.int64)[word], chance.astype(np.float32)
    places = np.split(np.cumsum(steps, dtype=np.int64), np.cumsum(sizes)[:-1])
    return pd.DataFrame({"block": blocks, "shard": states["shard"].iloc[0],
                         "message": [_packed(seen[p], chance[p]) for p in places]})


def _pairs(place: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a block, as word * words + context, and which of them each token is.

    Texts end with an end, so what precedes the first word of one is always an end.
    """
    place = place.astype(np.int64)
    return np.unique(place * words + np.roll(place, 1), return_inverse=True)


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(row_id, doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row.

    The model learns from rows whose boolean column ``held_out`` is not true and scores all.
    ``score`` is the log10 probability of the whole text and its end; ``perplexity`` is 10 to
    the power of -score / n_tokens. ``base_score`` is that of a unigram model with one added to
    every count. Tokens never learned share the probability of one unknown word. Null texts
    count as empty and have one token, the end. An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    rows = (pick(docs, doc_id=id_col, text=text_col, held_out=held_out)
            .withColumn("text", text_bytes()).withColumn("held_out", F.coalesce("held_out", F.lit(False))))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // SHARD_BYTES).bit_length())

    def read(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [tokens(t.as_py()) for t in batch.column("text")]
            sizes = np.array([len(t) for t in texts])
            words, place = np.unique(np.concatenate(texts), return_inverse=True)
            numbers = batch.column("row_id").to_numpy()
            learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[:1]), pa.array([-1], pa.int64()),
                 pa.array([_packed(numbers, sizes, learned, place.astype(np.uint32))], pa.binary()),
                 pa.array([_packed(words)], pa.binary())], names=["block", "shard", "message", "words"])

    def asked(batches):
        for batch in batches:
            for block, message, words in zip(*[batch.column(c) for c in ("block", "message", "words")]):
                _, sizes, learned, place = _unpacked(message.as_py())
                words, = _unpacked(words.as_py())
                pairs, which = _pairs(place, len(words))
                counts = np.bincount(which[np.repeat(learned, sizes)], minlength=len(pairs)).astype(np.uint32)
                word, context = words[pairs // len(words)], words[pairs % len(words)]
                shard, cuts = _places(word, bits)
                messages = [_packed(*[np.diff(h[a:b], prepend=np.uint64(0)) for h in (word, context)], counts[a:b])
                            for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(messages), pa.int64()), pa.array(shard),
                     pa.array(messages, pa.binary())], names=["block", "shard", "message"])

    message = "block long, shard long, message binary"
    blocks = stored(rows.mapInArrow(read, f"{message}, words binary"))
    folder = job_dir(docs.sparkSession, f"seats-{uuid.uuid4().hex}")
    gathered = saved_at(blocks.mapInArrow(asked, message).groupBy("shard").applyInPandas(
        lambda frame: _gathered(frame, bits), STATE), f"{folder}/pairs")
    learned, words, *whole = _whole(gathered) or [0.0] * 4

    def together(states: DataFrame, totals: DataFrame):
        return states.groupBy("shard").cogroup(totals.groupBy("shard"))

    def swept(whole: list[float], sweep: int):
        return lambda state, totals: _swept(state, totals, bits, words, whole, sweep)

    # Only the last state is kept: all of them together would be larger than the texts.
    state, wholes = saved_at(together(gathered, _totals(_parts(gathered))).applyInPandas(
        lambda state, totals: _started(state, totals, bits), STATE), f"{folder}/0"), []
    for sweep in range(SWEEPS):
        state = saved_at(together(state, _totals(_parts(state))).applyInPandas(swept(whole, sweep), STATE), f"{folder}/{sweep + 1}")
        discard(docs.sparkSession, f"{folder}/{sweep}")
        whole = _whole(state) or [0.0] * 2
        wholes.append((words, *whole))
    # A context's tables are one for each distinct word and those that sampling added.
    tables = _parts(gathered).unionByName(_parts(state).withColumn("shard", F.lit(-1).cast("long")))
    both = (gathered.select("shard", "message", F.lit(0).alias("part"))
            .unionByName(state.select("shard", "message", F.lit(1).alias("part"))))
    # Stored, so that the shards' pairs and states are gone before texts and answers are shuffled.
    answers = saved_at(together(both, _totals(tables).where("shard >= 0")).applyInPandas(
        lambda states, totals: _answers(states, totals, wholes[-SAMPLES:]), message), f"{folder}/answers")
    for part in ("pairs", SWEEPS):
        discard(docs.sparkSession, f"{folder}/{part}")

    def added(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("shard")
        numbers, sizes, _, place = _unpacked(frame["message"].iloc[0])
        seen, chance = [np.concatenate(c) for c in zip(*[_unpacked(m) for m in frame["message"].iloc[1:]])]
        which, starts = _pairs(place, int(place.max()) + 1)[1], np.cumsum(sizes) - sizes
        base = np.log10((seen + 1) / (learned + words + 1))
        return pd.DataFrame({"row_id": numbers, "n_tokens": sizes,
                             "n_known": np.add.reduceat((seen > 0).astype(np.int64)[which], starts),
                             "base_score": np.add.reduceat(base[which], starts),
                             "score": np.add.reduceat(np.log10(chance.astype(float))[which], starts)})

    scores = blocks.drop("words").unionByName(answers).groupBy("block").applyInPandas(
        added, "row_id long, n_tokens long, n_known long, base_score double, score double")
    return (rows.select("row_id", "doc_id", "held_out").join(scores, "row_id")
            .select("row_id", "doc_id", "held_out", "n_tokens", "n_known",
                    F.lit(int(learned)).cast("long").alias("train_tokens"), "base_score", "score"))
