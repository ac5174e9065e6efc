"""Drawing documents that look like a target corpus, by importance resampling.

Both corpora are described by how often their n-grams fall into hashed buckets.
A document's weight is the mean log ratio of target to source over its n-grams;
adding Gumbel noise fixed by its id and keeping the highest sums draws documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.decontaminate import words_of
from permitflow.operators.ordering import dense_position


@cache
def _patterns(longest: int) -> list[regex.Pattern]:
    """One pattern per length: that many words from the start of a word on, between single spaces."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % more) for more in range(longest)]


def feature_buckets(text: bytes | None, longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words, repeats included."""
    spaced = b" ".join(words_of(text))
    codes = [crc32(found[0]) for p in _patterns(longest) for found in p.finditer(spaced, overlapped=True)]
    return np.array(codes, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all rows' first column in each bucket; every task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source in each bucket, with one more feature in all of them."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, n_features, weight, score, rank)`` per row of ``docs``.

    ``rank`` numbers the drawn documents from 1: the ``percent`` (rounded down)
    with the highest scores among those of at least ``least_words`` words, ties
    to the smaller id. All others have none. Words are lower-cased runs of ASCII
    letters, digits and all other signs beyond ASCII.

    A null or empty text has no features and weight 0, a null id draws its noise
    as an empty one and loses ties. Repeated rows each keep their row and may all be
    drawn; other columns are ignored. Either table may be empty.

    The driver holds two counts per bucket and tasks one gain per bucket, whatever
    the size of the corpora.
    """
    text = lambda df: df.select(F.col(text_col).cast("binary").alias("text"))
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(text(docs), longest, buckets), bucket_counts(text(target), longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(t.as_py(), longest, buckets) for t in batch.column(1)]
            weights = [int(gains.value[f].sum()) // max(len(f), 1) for f in found]
            # A text of n words has n + (n - 1) + ... runs of up to `longest` words.
            enough = [len(f) >= sum(max(least_words - k, 0) for k in range(longest)) for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64()), pa.array(enough, pa.bool_())],
                                             ["id", "n_features", "weight", "eligible"])

    noise_key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(noise_key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
              .mapInArrow(weigh, f"id {docs.schema[id_col].dataType.simpleString()}, n_features long, weight long, eligible boolean")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))))
    placed = dense_position(scored, ["eligible"], [F.desc("score"), F.asc_nulls_last("id"), F.asc("n_features")])
    drawn = placed.where("eligible").count() * percent // 100
    return placed.select("id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("position") <= drawn), F.col("position")).alias("rank"))
