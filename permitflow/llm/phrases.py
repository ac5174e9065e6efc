"""Phrases whose words occur together more than apart, by prefix-free parsing.

Texts are cut into overlapping chunks wherever a few neighbouring words hash to a
chosen remainder, so equal passages give equal chunks wherever they stand. Every
different chunk is kept once with its frequency, and phrases are counted inside
chunks by that weight. Neighbouring chunks share the words of the cut; a phrase
counts in the chunk where it starts ahead of them, which is one chunk only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitflow.session import new_run_folder

# 0xFF never occurs in UTF-8, so it can stand for the end of a piece.
_BREAK = b"\xff"
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_BREAKS = re.compile(rb" *\xff[ \xff]*")


def chunks_of(text: bytes, overlap: int, spacing: int) -> Iterator[bytes]:
    """Chunks of about ``spacing`` words; each but the last ends with the ``overlap`` words the next begins with, the last with breaks."""
    words = _BREAKS.sub(b" \xff ", text.translate(_BYTES)).split()
    if not words:
        return
    end = len(words)
    words += [_BREAK] * overlap
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.zeros(end, np.uint64)
    for k in range(overlap):
        mixed = (mixed + codes[k:k + end]) * np.uint64(0x9E3779B97F4A7C15)
    cuts = np.flatnonzero((mixed >> np.uint64(32)) % np.uint64(spacing) == 0).tolist()
    starts = [0, *(c for c in cuts if c)]
    for start, stop in zip(starts, [*starts[1:], end]):
        yield b" ".join(words[start:stop + overlap])


def parse(docs: DataFrame, overlap: int, spacing: int) -> DataFrame:
    """The different chunks ``(lang, chunk, n)`` of ``(lang, text)`` rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for row, (lang, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                own = list(chunks_of(text.as_py() or b"", overlap, spacing))
                langs += [lang.as_py()] * len(own)
                found += own
                if len(found) >= 50_000 or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "chunk"])
                    langs, found = [], []

    return docs.mapInArrow(cut, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("n"))


class ChunkBatch:
    """The words of some chunks in one row of arrays."""

    def __init__(self, batch: pa.RecordBatch, overlap: int, n_buckets: int):
        self.n_buckets = n_buckets
        chunks = batch.column(1).to_pylist()
        sizes = np.array([c.count(b" ") + 1 for c in chunks])
        self.words = b" ".join(chunks).split(b" ")
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.codes = np.fromiter(map(numbers.__getitem__, self.words), np.int64, len(self.words))
        self.different = len(numbers)
        self.langs, lang = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
        self.lang = np.repeat(lang, sizes)
        self.weights = np.repeat(batch.column(2).to_numpy(), sizes)
        # A chunk owns the phrases that start before its last `overlap` words.
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(self.words))
        self.is_word = self.codes != numbers.get(_BREAK, -1)
        self.owned = self.is_word & (left > overlap)
        self.hashes = np.fromiter(map(crc32, numbers), np.uint64, len(numbers))[self.codes]
        self.of_lang = np.array([crc32(name.encode()) for name in self.langs], np.uint64)[self.lang]

    def places(self, full: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 2 to ``longest`` words: where one may be frequent, and the bucket of that at each place.

        ``full`` has a bitmap of full buckets for each length from 2 on, as far as
        known. What runs on past the end of a chunk is never owned by it.
        """
        able, mixed, following = self.is_word, self.hashes + self.of_lang, self.hashes
        for known in [*full, *[None] * longest][:longest - 1]:
            able, following = able & np.append(able[1:], False), np.append(following[1:], following[:1])
            mixed = (mixed * np.uint64(0x9E3779B97F4A7C15) + following) * np.uint64(0xC2B2AE3D27D4EB4F)
            buckets = ((mixed >> np.uint64(32)) % np.uint64(self.n_buckets)).astype(np.int64)
            if known is not None:
                able = able & (known[buckets >> 5] >> (buckets & 31).astype(np.uint32) & 1).astype(bool)
            yield self.owned & able, buckets


def full_buckets(chunks: DataFrame, size: int, shorter: list[np.ndarray], overlap: int, least: int, n_buckets: int) -> np.ndarray:
    """A bitmap of the buckets that hold ``least`` phrases of ``size`` words or more."""
    shared = chunks.sparkSession.sparkContext.broadcast(shorter)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = ChunkBatch(batch, overlap, n_buckets)
            *_, (used, buckets) = b.places(shared.value, size)
            yield pa.RecordBatch.from_arrays([pa.array(buckets[used]), pa.array(b.weights[used])], ["bucket", "n"])

    full = (chunks.mapInArrow(count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.floor(F.col("bucket") / 32).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(bucket % 32 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(n_buckets // 32 + 1, np.uint32)
    bitmap[full["place"].to_numpy()] = full["bits"].to_numpy().astype(np.uint32)
    return bitmap


def count_phrases(chunks: DataFrame, longest: int, least: int, n_buckets: int = 1 << 26) -> DataFrame:
    """``(lang, phrase, n)`` of all words and phrases that occur ``least`` times or more, and all words of a language under a null phrase.

    A phrase can only be that frequent if the shorter phrases in it are. Lengths are
    therefore first counted in ``n_buckets``, one after the other, and only phrases
    from full buckets are counted by text. Fewer buckets cost time, not results.
    """
    overlap, full = longest - 1, []
    for size in range(2, max(longest, 3)):
        full.append(full_buckets(chunks, size, full, overlap, least, n_buckets))
    shared = chunks.sparkSession.sparkContext.broadcast(full)

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = ChunkBatch(batch, overlap, n_buckets)
            at, group = np.flatnonzero(b.owned), b.lang
            totals = np.bincount(b.lang[at], b.weights[at], len(b.langs)).astype(np.int64)
            langs, phrases, counts = [b.langs], [None] * len(b.langs), [totals]
            for size, used in enumerate([b.owned, *(used for used, _ in b.places(shared.value, longest))], 1):
                at = np.flatnonzero(used)
                # `group` tells phrases one word shorter apart, so this key is exact.
                different, first, number = np.unique(group[at] * b.different + b.codes[at + size - 1], return_index=True, return_inverse=True)
                counts.append(np.bincount(number, b.weights[at], len(different)).astype(np.int64))
                langs.append(b.langs[b.lang[at[first]]])
                phrases += [b" ".join(b.words[p:p + size]) for p in at[first].tolist()]
                group = np.zeros(len(b.words), np.int64)
                group[at] = number
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(langs), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts))],
                                             ["lang", "phrase", "n"])

    return (chunks.mapInArrow(count_all, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | F.col("phrase").isNull()))


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def _exact(number: Column | int) -> Column:
    """Wide enough for any product of a count and a small factor."""
    return (F.lit(number) if isinstance(number, int) else number).cast("decimal(28,0)")


def rank_phrases(counts: DataFrame, most: int, contained_percent: int) -> DataFrame:
    """Score the phrases among ``counts`` and rank the first ``most`` of each language."""
    words = counts.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    phrases = words.where("size(words) > 1").withColumnRenamed("n", "a")
    single = words.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
            .join(single.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(single.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .withColumns({"twice": _exact(F.col("a")) * 2_000_000, "both": _exact(F.col("l")) + _exact(F.col("r"))})
            .withColumn("score", F.expr("twice div both")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = (phrases.where("size(words) > 2").select("lang", "words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
             .select("lang", _part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * contained_percent))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each share of a language passes on its own first phrases, so no task ranks a whole language.
    share = F.pmod(F.hash("phrase"), F.lit(64))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.join(counts.where("phrase is null").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_phrases(docs: DataFrame, longest: int = 4, least: int = 30, most: int = 2000, contained_percent: int = 80, spacing: int = 32,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The first ``most`` phrases of 2 to ``longest`` words of every language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts all occurrences of the phrase and must reach ``least``; ``l`` and
    ``r`` count the parts before and after its weakest cut, ``n`` all words of the
    language, and ``score`` is two million times ``a / (l + r)``, rounded down. A phrase
    inside a longer one that has ``contained_percent`` of its occurrences is left out.

    Words are separated by spaces and tabs, A-Z are lowered, and no phrase crosses
    ``. , ; : ! ?`` or a line end. A null text is empty, a null language is ``und``,
    repeated rows count each time, and no documents give no rows.
    """
    folder = new_run_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    parse(texts, longest - 1, spacing).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    count_phrases(docs.sparkSession.read.parquet(f"{folder}/chunks"), longest, least).write.parquet(f"{folder}/counts")
    return rank_phrases(docs.sparkSession.read.parquet(f"{folder}/counts"), most, contained_percent)
