"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character 1- to 3-grams.  Document
frequencies come from every labelled row.  The model is trained on a bounded
sample with follow-the-regularised-leader steps under an elastic-net penalty,
then a temperature fitted on rows left out of that training calibrates its
probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
ORDERS = (1, 2, 3)
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
OTHERS = regex.compile(r"[^\p{L}\p{M}]+")
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed character n-grams of the whole text; runs of other characters count as one space."""
    clean = f" {OTHERS.sub(' ', text.lower()).strip()} "
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(clean), CHARS_AT_ONCE):
        chars = np.frombuffer(clean[start:start + CHARS_AT_ONCE + ORDERS[-1] - 1].encode("utf-32-le", "replace"), "<u4")
        codes = chars.astype(np.uint64)
        for order in ORDERS:
            last = min(CHARS_AT_ONCE, len(codes) - order + 1)
            if last > 0:
                mixed = sum(codes[i:i + last] * MULTIPLIERS[i] for i in range(order)) * MULTIPLIERS[0]
                counts += np.bincount((mixed >> np.uint64(50)).astype(np.int64), minlength=FEATURES)
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features present in a document and their TF-IDF weights, of length one."""
    present = np.flatnonzero(counts)
    weights = np.log1p(counts[present]) * idf[present]
    return present, weights / np.linalg.norm(weights)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """Labels, inverse document frequencies, weights (feature by label) and the calibration temperature."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Label and calibrated probability; ``und`` and 0 for a text without a letter or an untrained model."""
        if not text or not self.labels or not LETTER.search(text):
            return UNKNOWN, 0.0
        present, x = weigh(ngram_counts(text), self.idf)
        chance = softmax(x @ self.weights[present] / self.temperature)
        best = int(chance.argmax())
        return self.labels[best], float(chance[best])


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
               alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Follow-the-regularised-leader weights; ``l1`` keeps weights of weak features at exactly zero."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def solve(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        step = (beta + np.sqrt(ni)) / alpha + l2
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / step)

    for _ in range(epochs):
        for (present, x), label in zip(rows, labels):
            zi, ni = z[present], n[present]
            w = solve(zi, ni)
            error = softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[present] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[present] = ni + g * g
    return solve(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows that were not trained on (1 if there are none)."""
    if not len(labels):
        return 1.0
    tried = np.exp(np.linspace(math.log(0.25), math.log(20), 200))
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
        present = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(seen[present])], ["feature", "docs"])

    found = np.zeros(FEATURES, np.int64)
    for row in texts.mapInArrow(run, "feature long, docs long").groupBy("feature").agg(F.sum("docs")).collect():
        found[row[0]] = row[1]
    return found


def fit_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang",
                       training_documents: int = 8000) -> LanguageModel:
    """Fit on the labelled rows of ``docs``; rows with a null or letterless text or a null label are ignored.

    All those rows count for document frequencies.  The weights are trained
    on about ``training_documents`` different texts, the same number per label
    as far as a label has them, chosen by a hash of the text.  Copies count
    once, so that number bounds the memory of the one task that trains.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    copies = rows.groupBy("label", F.xxhash64("text")).agg(F.count(F.lit(1)).alias("rows"))
    found = copies.groupBy("label").agg(F.count(F.lit(1)).alias("texts"), F.sum("rows").alias("rows")).collect()
    sizes, documents = {r["label"]: r["texts"] for r in found}, sum(r["rows"] for r in found)
    labels = sorted(sizes)
    if not labels:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)), 1.0)
    idf = np.log((1 + documents) / (1 + _document_frequencies(rows.select("text")))) + 1

    share = F.create_map(*[F.lit(v) for k in labels for v in (k, training_documents / len(labels) / sizes[k])])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < share[F.col("label")]).distinct()

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b.assign(x=[weigh(ngram_counts(t), idf) for t in b["text"]], draw=pd.util.hash_array(
            b["text"].to_numpy(object), categorize=False)).drop(columns="text") for b in batches]
        if not parts:
            return
        taken = pd.concat(parts).sort_values("draw", kind="stable")
        y = np.searchsorted(labels, taken["label"].to_numpy(str))
        x, kept = taken["x"].tolist(), taken["draw"].to_numpy(np.uint64) % 5 == 0
        weights = train_ftrl([v for v, k in zip(x, kept) if not k], y[~kept], len(labels))
        logits = np.array([v @ weights[i] for (i, v), k in zip(x, kept) if k]).reshape(-1, len(labels))
        yield pd.DataFrame({"weights": [weights.tobytes()], "temperature": [fit_temperature(logits, y[kept])]})

    fitted = sample.repartition(1).mapInPandas(train, "weights binary, temperature double").first()
    if fitted is None:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), 1.0)
    weights = np.frombuffer(bytes(fitted["weights"])).reshape(FEATURES, len(labels))
    return LanguageModel(labels, idf, weights, fitted["temperature"])


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct ``lang_pred``, ``score`` for a text column."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)


def training_fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for rows that may be learned from; about one in ``folds`` is held out by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds != 0, F.lit(False))


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that have no identifiable language or a score below ``min_score``.

    A model without labels can tell no language, so then only null and letterless texts go.
    """
    if not model.labels:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language_of(model, F.col(text_col)).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= min_score)).select("row.*")
