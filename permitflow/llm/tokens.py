"""Token ids of a corpus in files that give any token directly.

Ids are stored as directly addressable codes: the lowest byte of every id
forms the first level, and a bitmap marks the ids that continue in the next
level. Counts of set bits before each 512-bit block tell where an id continues,
so one id is read without decoding its neighbours. The files are Parquet, one
row per run of documents, so any storage Spark writes to will do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_BLOCK = 512
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        ones = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": np.packbits(more).tobytes(),
                       "ranks": (np.cumsum(ones, dtype=np.uint32) - ones).tobytes()})
        rest = rest[more] >> 8
    return levels


def unpack(levels: Sequence[dict[str, bytes]]) -> np.ndarray:
    """All ids of the levels, in order."""
    deeper = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids)).view(bool)
        ids[more] |= deeper << 8
        deeper = ids
    return deeper


def token_at(levels: Sequence[dict[str, bytes]], index: int) -> int:
    """One id, read from at most a byte and one bitmap block per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][index] << 8 * depth
        if not level["more"][index // 8] >> (7 - index % 8) & 1:
            break
        block = index // _BLOCK
        bits = int.from_bytes(level["more"][block * _BLOCK // 8:index // 8 + 1], "big") >> (7 - index % 8)
        index = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + bits.bit_count() - 1
    return value


class WordIds(dict):
    """Ids of white-space separated words as little-endian bytes.

    For tokenizers that drop white space and split words into runs of letters,
    single digits and runs of other signs, so a text's ids are those of its
    words in turn. Words repeat far more often than they are new; the table
    starts afresh once it holds ``limit`` words.
    """

    # Signs between a letter or digit and white space are a run of their own.
    _TRAILING = re.compile(r"[.,;:!?%$#*&|](?<=[^\W_][.,;:!?%$#*&|])[.,;:!?%$#*&|]*(?=\s|$)")
    # str.split() also splits at the first four, which are no white space to
    # the tokenizer; the last becomes a letter and a mark in lower case.
    _ODD = "\x1c\x1d\x1e\x1f\u0130"

    def __init__(self, tokenizer: Tokenizer, limit: int = 600_000):
        self.tokenizer, self.limit = tokenizer, limit
        signs = ByteLevel(add_prefix_space=False, use_regex=False)
        self.latin = {n: signs.pre_tokenize_str(chr(n))[0][0] for n in range(128, 0x250) if chr(n).isalpha()}

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        # Some Latin capitals have their small letter beyond the table.
        if word.isalpha() and max(word) < "\u0250" and max(lower) < "\u0250":
            ids = [t.id for t in self.tokenizer.model.tokenize(lower.translate(self.latin))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= self.limit:
            self.clear()
        self[word] = out = np.array(ids, "<u4").tobytes()
        return out

    def encode(self, text: str) -> np.ndarray:
        if any(sign in text for sign in self._ODD):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.frombuffer(b"".join(map(self.__getitem__, self._TRAILING.sub(r" \g<0>", text).split())), "<u4")


@cache
def _words(tokenizer_json: str) -> WordIds:
    """One table per worker process, kept between its tasks."""
    return WordIds(Tokenizer.from_str(tokenizer_json))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text", run_ids: int = 1 << 20) -> None:
    """Tokenize whole texts and write their ids in ascending document order.

    Every document is followed by ``end_id``; a null text has only that.
    Documents are dealt out by ranges of their id, and each task writes runs of
    about ``run_ids`` ids. Documents with equal ids are ordered by text.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType
    arrow = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64() if id_type.typeName() == "long" else pa.string())),
                       ("ends", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, first = _words(vocabulary.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, ends, size = [], [], [], 0
        end = np.array([end_id], np.uint32)

        def run() -> pa.RecordBatch:
            row = {"shard": shard, "first": first, "doc_ids": doc_ids, "ends": ends, "levels": pack(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], arrow)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                own = words.encode(text.as_py() or "")
                ids += [own, end]
                size += len(own) + 1
                ends.append(size)
                doc_ids.append(doc_id.as_py())
                if size >= run_ids:
                    yield run()
                    first += size
                    doc_ids, ids, ends, size = [], [], [], 0
        if ends:
            yield run()

    key = F.col(id_col) if id_type.typeName() == "long" else F.col(id_col).cast("string")
    (docs.select(key.alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, f"shard int, first long, doc_ids array<{'long' if id_type.typeName() == 'long' else 'string'}>, ends array<long>, "
                         "levels array<struct<chunks:binary,more:binary,ranks:binary>>")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written runs with ``start``, the number of ids in all files before each.

    One total per writing task is gathered to number the files.
    """
    runs = spark.read.parquet(path)
    totals = runs.groupBy("shard").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("n")).orderBy("shard").collect()
    before = np.cumsum([0, *(r["n"] for r in totals)]).tolist()
    shards = spark.createDataFrame([(r["shard"], b) for r, b in zip(totals, before)], "shard int, before long")
    return runs.join(F.broadcast(shards), "shard").select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "ends", "levels")


def documents_of(runs: DataFrame) -> DataFrame:
    """One row ``(doc_id, start, ids)`` per document of the runs, ``ids`` as little-endian unsigned 32-bit bytes."""
    id_type = runs.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, ends, levels = (batch.column(k)[row] for k in range(4))
                ids, ends = unpack(levels.as_py()).astype("<u4"), ends.as_py()
                begins = [0, *ends[:-1]]
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays([
                        doc_ids.values[part], pa.array([start.as_py() + b for b in begins[part]], pa.int64()),
                        pa.array([ids[b:e].tobytes() for b, e in zip(begins[part], ends[part])], pa.binary())], ["doc_id", "start", "ids"])

    return runs.mapInArrow(read, f"doc_id {id_type}, start long, ids binary")


def tokens_at(runs: DataFrame, positions: Sequence[int]) -> dict[int, int]:
    """The ids at a few positions of the whole corpus; only the runs that hold them are read."""
    found = {}
    for position in positions:
        run = runs.where((F.col("start") <= position) & (F.col("start") + F.element_at("ends", -1) > position)).select("start", "levels").first()
        if run:
            found[position] = token_at([level.asDict() for level in run["levels"]], position - run["start"])
    return found
