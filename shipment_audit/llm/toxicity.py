"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct character n-grams it holds, hashed into a
fixed number of slots.  Each slot is scaled by its naive Bayes log-count ratio
between toxic and other texts, and a logistic regression is fitted on the
scaled features.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.batches import map_texts

SLOT_BITS = 20
SIZES = (3, 4, 5)
#: Odd multipliers of a rolling hash, one for each character of an n-gram.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def slots(text: str | None) -> np.ndarray:
    """Slots of all n-grams of a lower-cased text padded by a space at both ends, repeats included."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed, found = np.zeros(len(codes), np.uint32), [np.empty(0, np.uint32)]
    for i in range(min(max(SIZES), len(codes))):
        mixed = (mixed[: len(codes) - i] ^ codes[i:]) * FACTORS[i]
        mixed ^= mixed >> np.uint32(15)
        if i + 1 in SIZES:
            found.append(mixed >> np.uint32(32 - SLOT_BITS))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    """One weight for each slot (log-count ratio times fitted coefficient), and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that a reader would label the text toxic."""
        found = slots(text)
        found = np.unique(found[self.weights[found] != 0])
        margin = float(self.weights[found].sum(dtype=np.float64)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(
    texts: Iterable[str | None],
    toxic: Iterable[bool],
    least_texts: int = 8,
    least_ratio: float = 1.2,
    penalty: float = 1e-3,
    steps: int = 150,
) -> ToxicityModel:
    """Fit the classifier, with both classes weighted alike.

    Slots seen in fewer than `least_texts` texts, or with an absolute log-count
    ratio below `least_ratio`, carry no weight.  With texts of one class only,
    every text gets that class's smoothed share as its score.
    """
    y = np.array([bool(t) for t in toxic], bool)
    rows = [np.unique(slots(t)) for t in texts]
    if not 0 < y.sum() < len(y):
        share = (y.sum() + 1) / (len(y) + 2)
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), float(np.log(share / (1 - share))))
    bad, good = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    for row, toxic_row in zip(rows, y):
        (bad if toxic_row else good)[row] += 1
    ratio = np.log((bad + 1) / (y.sum() + 2)) - np.log((good + 1) / ((~y).sum() + 2))
    telling = (bad + good >= least_texts) & (np.abs(ratio) >= least_ratio)
    rows = [row[telling[row]] for row in rows]
    hits, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used, columns = np.unique(hits, return_inverse=True)
    scaled = ratio[hits]
    share = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum())
    w, b = np.zeros(len(used)), 0.0
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):  # Adam over the whole sample
        margin = np.bincount(owner, scaled * w[columns], len(rows)) + b
        error = share * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - y)
        slope = np.append(np.bincount(columns, scaled * error[owner], len(used)) + penalty * w, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    weights[used] = w * ratio[used]
    return ToxicityModel(weights, float(b))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = 2500) -> ToxicityModel:
    """Fit the classifier on labelled texts, at most `per_class` of each label.

    The bound keeps the fit on the driver small at any corpus size.  Which
    texts are taken depends on a hash of doc_id alone, so reruns agree.
    `usable` is a condition on `labels` that training rows must meet.  Rows
    without a label, an id or a text are left out.
    """
    rows = labels.where(usable) if usable is not None else labels
    rows = rows.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").distinct()
    picked = [rows.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    found = sample.orderBy("doc_id", "text").limit(2 * per_class).select("text", "toxic").toArrow()
    return fit(found["text"].to_pylist(), found["toxic"].to_pylist())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id and `score` from 0 to 1 (higher: likelier toxic).

    One row for each input row.  A null text scores like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.score(t) for t in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), score, f"doc_id {kind}, score double")
