"""Finding benchmark passages in documents with Wu-Manber search over words.

The test strings are all windows of consecutive benchmark words. A shift table
over pairs of neighbouring words tells how far the search may jump without
missing a window, the last pair of a window selects the few windows that can
end there, and those are compared word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits, a-z and all bytes of non-ASCII characters belong to words, A-Z is
# lowered, every other ASCII character separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class WindowTable:
    """Shift table and buckets for windows of at least ``size`` words."""

    def __init__(self, windows: dict[tuple[bytes, ...], list[str]]):
        self.size = size = min(map(len, windows))
        self.block = block = min(2, size)
        self.skip = size - block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[int, dict[tuple[bytes, ...], list[str]]]] = defaultdict(lambda: defaultdict(dict))
        for window, items in windows.items():
            for end in range(block, size + 1):
                part = window[end - block:end]
                self.shift[part] = min(self.shift.get(part, self.skip), size - end)
            self.buckets[window[size - block:size]][len(window)][window] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """Every occurrence as (first word, word after the last, items)."""
        end, size, block, shift = self.size, self.size, self.block, self.shift
        while end <= len(words):
            part = tuple(words[end - block:end])
            jump = shift.get(part, self.skip)
            if jump:
                end += jump
                continue
            start = end - size
            for length, windows in self.buckets[part].items():
                items = windows.get(tuple(words[start:start + length]))
                if items:
                    yield start, start + length, items
            end += 1


def window_tables(items: list[tuple[str | None, bytes]], window: int) -> list[WindowTable]:
    """One table for full windows and one for items shorter than a window."""
    found: dict[bool, dict[tuple[bytes, ...], list[str]]] = {True: defaultdict(list), False: defaultdict(list)}
    for item, text in items:
        words = words_of(text)
        if words:
            for w in {tuple(words[i:i + window]) for i in range(max(1, len(words) - window + 1))}:
                found[len(w) == window][w].append(item)
    return [WindowTable(windows) for windows in found.values() if windows]


def join_ranges(ranges: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and adjacent ranges become one."""
    out: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _scan(docs: DataFrame, items: list[tuple[str | None, bytes]], window: int) -> DataFrame:
    """``docs`` has columns id, text_key and text (bytes)."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    schema = f"id {docs.schema['id'].dataType.simpleString()}, text_key binary, n_words long, hits array<struct<start:long,end:long>>, items array<string>"
    types = pa.schema([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                       ("items", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = window_tables(shared.value, window)
        for batch in batches:
            rows = []
            for text in batch.column(2):
                words = words_of(text.as_py())
                found = [hit for t in tables for hit in t.search(words)]
                rows.append({"n_words": len(words), "hits": join_ranges((s, e) for s, e, _ in found),
                             "items": list({i for *_, items in found for i in items if i is not None})})
            out = pa.RecordBatch.from_pylist(rows, types)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *out.columns],
                                             ["id", "text_key", *types.names])

    return docs.mapInArrow(scan, schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 2_000_000,
                            id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row ``(id, n_words, n_hit, spans, items)`` per document.

    ``spans`` are the sorted word ranges ``[start, end)`` covered by windows
    of ``window`` consecutive benchmark words (a shorter item is one window),
    ``n_hit`` the number of words in them and ``items`` the sorted ids, as text, of the items with such a window. A
    null or empty text has no words, an item without an id marks words but is
    not named, and repeated documents each keep their row.

    The benchmark goes to the tasks in blocks of about ``block_bytes``, so its
    search tables fit in memory whatever its size; every block is searched in
    all documents.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text").cast("binary").alias("text")).where("text is not null")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes) or 1
    source = docs.select(F.col(id_col).alias("id"),
                         (F.unhex(F.md5(text_col)) if blocks > 1 else F.lit(None).cast("binary")).alias("text_key"),
                         F.col(text_col).cast("binary").alias("text"))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    scans = [_scan(source, [tuple(r) for r in items.where(block == k).collect()], window) for k in range(blocks)]
    found = scans[0]
    if blocks > 1:
        hits = scans[0].where("size(hits) > 0")
        for scan in scans[1:]:
            hits = hits.unionByName(scan.where("size(hits) > 0"))
        hits = (hits.dropDuplicates(["text_key", "hits", "items"]).groupBy("text_key")
                .agg(F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items")))
        none = F.array()
        found = (scans[0].select("id", "text_key", "n_words").join(hits, "text_key", "left")
                 .withColumns({"hits": F.coalesce("hits", none), "items": F.coalesce("items", none)}))
    found = found.select("id", "n_words", F.array_sort("hits").alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))
    return found.select("id", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items")


def _covered(spans: Column) -> Column:
    """Number of words inside any of the sorted ranges."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["reach"]))).alias("words"),
        F.greatest(seen["reach"], span["end"]).alias("reach")), lambda seen: seen["words"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document counts as contaminated when benchmark passages make up at least a twentieth of its words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
