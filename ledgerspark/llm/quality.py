"""Document quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector; a word's vector sums those of the words around it,
shifted by how far away they stand. A document is the mean and spread of its words' vectors, and
a two-layer network turns that into a probability, whose temperature is set on rows the network
did not learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, prepare, stored, text_bytes

SAMPLE_ROWS = 12_000
VOCABULARY = 16_384
WIDTH = 64  # of word vectors
MARKS = 4  # entries of an index vector that are not 0
WINDOW = 2
SHAPES = 64  # vectors of words outside the vocabulary, by kind and length
CHUNK = 1 << 16

# Kinds of byte: 0 white space, 1 letter (and all bytes above ASCII), 2 digit, 3 other marks.
_KIND = np.array([0 if chr(b).isspace() and b < 128 else 1 if b > 127 or chr(b).isalpha()
                  else 2 if chr(b).isdigit() else 3 for b in range(256)], dtype=np.int8)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))


def words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and shape of each run of letters, digits or marks in ``text``.

    The shape tells kind, capitals and length, and stands in for words not in the vocabulary.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero(np.diff(kind, prepend=-1))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    hashes = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 63], starts)
    capitals = np.add.reduceat(((data >= 65) & (data <= 90)).astype(np.int64), starts)
    shape = (kind[starts] * 3 + np.where(capitals == 0, 0, np.where(capitals < sizes, 1, 2))) * 5
    shape = shape + np.minimum(np.log2(sizes).astype(np.int64), 4)
    real = kind[starts] > 0
    return hashes[real], shape[real].astype(np.int64)


@dataclass
class WordIds:
    """The vocabulary: ids of its words in hash order, then one id per shape."""

    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes) + SHAPES

    def of(self, text: bytes) -> np.ndarray:
        found, shapes = words(text)
        if not len(self.hashes):
            return shapes
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[at] == found, at, len(self.hashes) + shapes)


def context_sums(ids: WordIds, texts, seed: int = 0) -> np.ndarray:
    """For each id, the sum of the shifted index vectors of all words within the window."""
    rng = np.random.default_rng(seed)
    marks = rng.integers(0, WIDTH, (len(ids), MARKS))
    signs = rng.choice([-1.0, 1.0], (len(ids), MARKS))
    sums = np.zeros(len(ids) * WIDTH)
    for text in texts:
        own = ids.of(text)
        for shift in range(-WINDOW, WINDOW + 1):
            here = own[max(0, -shift):len(own) - max(0, shift)]
            there = own[max(0, shift):len(own) - max(0, -shift)]
            for k in range(MARKS):
                np.add.at(sums, here * WIDTH + (marks[there, k] + 7 * shift) % WIDTH, signs[there, k])
    return sums.reshape(len(ids), WIDTH)


@dataclass
class QualityModel:
    """Vocabulary, word vectors and the network's layers; ``temperature`` divides its output."""

    ids: WordIds
    vectors: np.ndarray
    layers: list[np.ndarray] | None = None
    center: np.ndarray | None = None
    scale: np.ndarray | None = None
    temperature: float = 1.0
    share: float = 0.5  # score of every text when there were no two classes to learn

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean and spread of the word vectors, how alike neighbours are, and the log of the
        number of words."""
        ids = self.ids.of(text)
        total, squares, alike = np.zeros(WIDTH), np.zeros(WIDTH), 0.0
        for low in range(0, len(ids), CHUNK):
            part = self.vectors[ids[low:low + CHUNK]]
            total += part.sum(axis=0)
            squares += np.einsum("ij,ij->j", part, part)
            alike += float(np.einsum("ij,ij->", part[1:], part[:-1]))
        mean = total / max(1, len(ids))
        spread = np.sqrt(np.maximum(squares / max(1, len(ids)) - mean ** 2, 0))
        return np.concatenate([mean, spread, [alike / max(1, len(ids)), np.log1p(len(ids))]])

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((pooled - self.center) / self.scale @ first + bias) @ second + last[0]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        if self.layers is None:
            return np.full(len(pooled), self.share)
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -40, 40)))

    def fit(self, pooled: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60,
            seed: int = 0) -> None:
        """Trains on four fifths of the rows and sets the temperature on the rest."""
        self.share = float(labels.mean()) if len(labels) else 0.5
        if len(set(labels.tolist())) < 2:
            return
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(labels))
        held, rest = order[:len(order) // 5], order[len(order) // 5:]
        self.center, self.scale = pooled[rest].mean(axis=0), pooled[rest].std(axis=0) + 1e-6
        width = pooled.shape[1]
        self.layers = [rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden),
                       rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(rest), max(1, len(rest) // 128)):
                inputs = (pooled[rows] - self.center) / self.scale
                inner = np.tanh(inputs @ self.layers[0] + self.layers[1])
                output = inner @ self.layers[2] + self.layers[3][0]
                error = (1 / (1 + np.exp(-np.clip(output, -40, 40))) - labels[rows]) / len(rows)
                back = np.outer(error, self.layers[2]) * (1 - inner ** 2)
                slopes = [inputs.T @ back + 1e-4 * self.layers[0], back.sum(axis=0),
                          inner.T @ error + 1e-4 * self.layers[2], np.array([error.sum()])]
                step += 1
                for i, slope in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                    self.layers[i] = self.layers[i] - 2e-3 * (first[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        if len(held):
            logits, sign = self.logits(pooled[held]), np.where(labels[held] > 0, -1, 1)
            grid = np.geomspace(0.25, 8, 61)
            self.temperature = float(grid[np.argmin([np.logaddexp(0, sign * logits / t).mean() for t in grid])])


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                  id_col: str = "doc_id", text_col: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits a model on about ``sample_rows`` rows of ``docs`` that ``labels`` marks 0 or 1.

    Rows are chosen by a hash of their id. The vocabulary is the sample's most frequent words;
    sums and features of the sample, bounded like it, reach the driver. Null labels and ids are
    left out, and the smallest label counts for an id labelled twice. Without labels of both
    kinds the model gives every text the same score.
    """
    spark = docs.sparkSession
    prepare(spark)
    marked = (pick(labels, doc_id=id_col, label=label_col).where("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.min("label").cast("double").alias("label")))
    number = marked.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = marked.where(draw < min(1.0, sample_rows / max(1, number)))
    rows = pick(docs, doc_id=id_col, text=text_col).select("doc_id", text_bytes().alias("text"))
    sample = stored(rows.join(F.broadcast(chosen), "doc_id").select("label", "text")).coalesce(12)

    def counted(batches):
        for batch in batches:
            parts = [words(t.as_py())[0] for t in batch.column("text")]
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)],
                                             names=["hash", "times"])

    frequent = (sample.mapInArrow(counted, "hash long, times long").groupBy("hash")
                .agg(F.sum("times").alias("times")).where("times > 4")
                .orderBy(F.desc("times"), "hash").limit(VOCABULARY).toArrow())
    ids = WordIds(np.sort(frequent.column("hash").to_numpy().astype(np.int64).view(np.uint64)))

    def summed(batches):
        sums = context_sums(ids, (t.as_py() for batch in batches for t in batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()], pa.binary())],
                                         names=["sums"])

    vectors = np.zeros((len(ids), WIDTH))
    for row in sample.mapInArrow(summed, "sums binary").toLocalIterator():
        vectors += np.frombuffer(row.sums, np.float32).reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    model = QualityModel(ids, vectors.astype(np.float32))

    def pooled(batches):
        for batch in batches:
            rows = [model.pooled(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())],
                                             names=["label", "pooled"])

    found = sample.mapInArrow(pooled, "label double, pooled binary").toArrow()
    features = np.array([np.frombuffer(v.as_buffer()) for v in found.column("pooled")])
    model.fit(features, found.column("label").to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row_id, doc_id, score, predicted) of every row: the probability of label 1, and 1 where
    it is at least ``threshold``. Null texts are scored as empty ones."""
    prepare(docs.sparkSession)
    rows = pick(docs, doc_id=id_col, text=text_col).withColumn("text", text_bytes())
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scored(batches):
        for batch in batches:
            if batch.num_rows:
                scores = model.scores(np.array([model.pooled(t.as_py()) for t in batch.column("text")]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_id"), batch.column("doc_id"), pa.array(scores),
                     pa.array((scores >= threshold).astype(np.int32))],
                    names=["row_id", "doc_id", "score", "predicted"])

    return rows.mapInArrow(scored, f"row_id long, doc_id {kind}, score double, predicted int")
