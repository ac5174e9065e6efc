"""Fitting on a bounded sample of labelled documents and scoring all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``most`` labelled documents, half of them of the rarer label where there are enough.

    ``labels`` has ``id`` and ``label`` (0, 1 or null). A hash of the id picks
    the documents, so the sample is the same in every run.
    """
    known = labels.select("id", F.col("label").cast("int").alias("label")).where("label in (0, 1) and id is not null")
    order = F.xxhash64(F.col("id").cast("string"))
    there = {0: 0, 1: 0} | {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rare = min(there, key=there.get)
    share = {rare: min(there[rare], most // 2)}
    share[1 - rare] = most - share[rare]
    part = lambda label: known.where(F.col("label") == label).orderBy(order, "id").limit(share[label])
    picked = F.broadcast(part(0).unionByName(part(1)))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
            .join(picked, "id").select("id", "text", "label").collect())
    rows.sort(key=lambda r: (str(r["id"]), bytes(r["text"])))
    return [bytes(r["text"]) for r in rows], np.array([r["label"] for r in rows], float)


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Runs of whole texts of about ``limit`` bytes."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def calibrate(values: np.ndarray, labels: np.ndarray, even: bool = True) -> tuple[float, float]:
    """Slope and offset of a logistic curve from a value to the label, by Newton steps.

    ``even`` gives both labels the same weight, however rare one is.
    """
    if not len(values):
        return 0.0, 0.0
    middle, spread = values.mean(), values.std() or 1.0
    x = np.stack([(values - middle) / spread, np.ones(len(values))], 1)
    share = 0.5 if not even else np.clip(labels.mean(), 1 / (len(labels) + 1), len(labels) / (len(labels) + 1))
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 0.01 * np.eye(2), x.T @ (weight * (labels - p)) - 0.01 * w)
    return float(w[0] / spread), float(w[1] - w[0] * middle / spread)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def score_texts(docs: DataFrame, score: Callable[[list[bytes]], np.ndarray],
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, score)`` per document; a null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            scores = np.concatenate([np.zeros(0), *map(score, chunks(texts))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double")


def keep_texts(docs: DataFrame, score: Callable[[list[bytes]], np.ndarray], least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``least``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(at)]
            scores = np.concatenate([np.zeros(0), *map(score, chunks(texts))])
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
