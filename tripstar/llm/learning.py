"""What the text classifiers share: bounded training samples and calibrated scores."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.text import map_texts


def fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int,
                  features: Callable[[], Callable[[list], list[bytes]]]) -> tuple[list[bytes], np.ndarray]:
    """Features and labels of at most about ``most_rows`` labelled documents, evenly from all labels.

    ``labels`` has doc_id and label. Rows are drawn by a hash of doc_id, so a
    repeated run draws the same ones. Features are made on the executors; only
    the drawn rows come to the driver.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    sizes = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return [], np.array([])
    share = F.coalesce(*(F.when(F.col("label") == value, F.lit(min(1.0, most_rows / len(sizes) / n)))
                         for value, n in sizes.items()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn.limit(2 * most_rows)), "doc_id")

    def start() -> Callable[..., list[Any]]:
        make = features()
        return lambda texts: [make(texts)]

    rows = map_texts(texts, ["text"], "features binary", start, ["doc_id", "label"]).collect()
    rows.sort(key=lambda r: (r["doc_id"], str(r["label"]), r["features"]))
    return [bytes(r["features"]) for r in rows], np.array([r["label"] for r in rows])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibration(margins: np.ndarray, positive: np.ndarray, steps: int = 500) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of the positive class."""
    scale = float(np.std(margins)) or 1.0
    x, target = margins / scale, np.where(positive, 1 - 1 / (2 + positive.sum()), 1 / (2 + (~positive).sum()))
    slope, offset = 1.0, 0.0
    for _ in range(steps):
        error = sigmoid(slope * x + offset) - target
        slope, offset = slope - 2 * float((error * x).mean()), offset - 2 * float(error.mean())
    return max(slope, 1e-3) / scale, offset
