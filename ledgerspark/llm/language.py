"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, over character trigrams,
predicts it; the language whose codeword loses least against all predictions is chosen, each
bit weighing as much as it was right in training. A wrong bit is outvoted by the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, prepare

FEATURES = 4096
SAMPLE_ROWS = 8000
UNKNOWN = "und"

# ASCII capitals in lower case, everything but letters as a space, other bytes as they are.
_FOLD = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() and b < 128 else 32
                  for b in range(256)], dtype=np.uint32)
_FOLD[128:] = np.arange(128, 256)


def trigram_features(text: str) -> np.ndarray:
    """Roots of the shares of hashed byte trigrams: a vector of length 1 (0 for empty texts)."""
    folded = _FOLD[np.frombuffer(f" {text} ".encode(), dtype=np.uint8)]
    mixed = (folded[:-2] * np.uint32(0x9E3779B1) ^ folded[1:-1] * np.uint32(0x85EBCA77)
             ^ folded[2:] * np.uint32(0xC2B2AE3D))
    counts = np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(classes: int, seed: int = 0) -> np.ndarray:
    """A matrix of +1 and -1 with a row per class: all ways to split up to five classes in two,
    and for more the random code, of many drawn, whose rows lie farthest apart."""
    if classes <= 5:
        splits = [[1] + [1 if s >> i & 1 else -1 for i in range(classes - 1)]
                  for s in range(2 ** (classes - 1) - 1)]
        return np.array(splits or [[1]], dtype=np.float32).T
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], dtype=np.float32), (classes, int(10 * np.log2(classes)) + 1))
        agree = code @ code.T - 2 * code.shape[1] * np.eye(classes)
        if (distance := code.shape[1] - agree.max()) > apart:
            best, apart = code, distance
    return best


@dataclass
class LanguageModel:
    """Weights of the bit classifiers, how far each bit is trusted, and the codewords."""

    languages: list
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, its probability, and whether a second one comes close."""
        margins = features @ self.weights + self.bias
        loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * self.code, -30, 30))) @ self.trust
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        shares = odds / odds.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        top = np.sort(shares, axis=1)[:, ::-1]
        close = top[:, 0] < 2 * top[:, 1] if len(self.languages) > 1 else np.zeros(len(best), bool)
        return best, top[:, 0], close


def _fit(features: np.ndarray, classes: np.ndarray, languages: list, steps: int = 300) -> LanguageModel:
    code = codewords(len(languages))
    targets = code[classes]
    balance = (len(classes) / (len(languages) * np.bincount(classes, minlength=len(languages))))[classes]
    weights, bias = np.zeros((FEATURES, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed, speed_bias = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        margins = targets * (features @ weights + bias)
        pull = targets * (balance[:, None] / (1 + np.exp(np.clip(margins, -30, 30)))) / len(classes)
        speed = 0.9 * speed + features.T @ pull.astype(np.float32) - 1e-5 * weights
        speed_bias = 0.9 * speed_bias + pull.sum(axis=0)
        weights += 20 * speed
        bias += speed_bias
    right = ((features @ weights + bias) * targets > 0).mean(axis=0)
    trust = np.maximum(right - 0.5, 1e-3)
    return LanguageModel(languages, code, weights, bias, trust / trust.mean())


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fits a model on about ``sample_rows`` rows with a language, as many of each language as
    of any other where there are enough. Rows are chosen by a hash of their id.

    One row per language and the features of the sample reach the driver. Rows without a
    language or text are not learned from; without any row the model knows no language.
    """
    prepare(docs.sparkSession)
    rows = pick(docs, doc_id=id_col, text=text_col, lang=lang_col).where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        none = np.zeros((0, 1), np.float32)
        return LanguageModel([], none, np.zeros((FEATURES, 1), np.float32), none.sum(axis=0), np.ones(1))
    each = max(1, sample_rows // len(counts))
    plan = docs.sparkSession.createDataFrame(
        [(lang, min(1.0, each / number)) for lang, number in counts.items()], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("row_id"))), F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(F.broadcast(plan), "lang").where(draw < F.col("share")).select("lang", "text")

    def featured(batches):
        for batch in batches:
            vectors = [trigram_features(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(vectors, pa.binary())],
                                             names=["lang", "features"])

    found = sample.mapInArrow(featured, "lang string, features binary").toArrow()
    order = found.column("lang").to_pylist()
    languages = sorted(set(order))
    features = np.vstack([np.frombuffer(v.as_buffer(), np.float16).astype(np.float32)
                          for v in found.column("features")])
    return _fit(features, np.array([languages.index(lang) for lang in order]), languages)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(row_id, doc_id, lang_pred, score, ambiguous) of every row.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts when the
    model knows no language. ``ambiguous`` marks texts whose second language is more than half
    as likely as the first.
    """
    prepare(docs.sparkSession)
    rows = pick(docs, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def predicted(batches):
        for batch in batches:
            langs, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            close, told, vectors = np.zeros(batch.num_rows, bool), [], []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                if model.languages and text and any(map(str.isalpha, text)):
                    told.append(i)
                    vectors.append(trigram_features(text))
            if told:
                best, share, near = model.predict(np.vstack(vectors))
                scores[told], close[told] = share, near
                for i, k in zip(told, best):
                    langs[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), pa.array(langs, pa.string()),
                 pa.array(scores), pa.array(close)],
                names=["row_id", "doc_id", "lang_pred", "score", "ambiguous"])

    return rows.mapInArrow(predicted, f"row_id long, doc_id {kind}, lang_pred string, score double, "
                                      "ambiguous boolean")
