"""Token counts of whole texts, tokenizing every distinct pre-token once.

A pre-token is a run without ASCII white space, its closing punctuation apart.
Tokens never reach across such runs, so a text has as many tokens as its
pre-tokens together. Pre-tokens repeat far more often than they are new: each
distinct one is tokenized once and only its number of tokens is kept.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from permitflow.session import new_run_folder

# Punctuation between an ASCII letter or digit and white space.
_CLOSING = re.compile(rb"(?<=[0-9A-Za-z])[.,;:!?]+(?![^\x09-\x0D\x20])")
# Texts that a tokenizer must cut at white space and before closing punctuation.
_PROBES = ("ab  cd\n1, ", "The end. It's x!? a\t b")


def pre_tokens(text: bytes) -> list[bytes]:
    return _CLOSING.sub(rb" \g<0>", text).split()


@cache
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _sizes(tokenizer: Tokenizer, pieces: list[bytes]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch([p.decode() for p in pieces], add_special_tokens=False)]


def _frequencies(texts: DataFrame, most: int = 500_000) -> DataFrame:
    """``(piece, n)``: occurrences of every distinct pre-token; tasks add up before they send."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def parts() -> Iterator[pa.RecordBatch]:
            rows = iter(found.items())
            while part := list(islice(rows, 50_000)):
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in part], pa.binary()), pa.array([n for _, n in part], pa.int64())], ["piece", "n"])
            found.clear()

        for batch in batches:
            for text in batch.column(0):
                found.update(pre_tokens(text.as_py() or b""))
                if len(found) >= most:
                    yield from parts()
        yield from parts()

    return texts.mapInArrow(count, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def _tokenized(frequencies: DataFrame, vocabulary) -> DataFrame:
    """``(piece, n, size)`` with the number of tokens of every distinct pre-token."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(_sizes(_tokenizer(vocabulary.value), batch.column(0).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes], ["piece", "n", "size"])

    return frequencies.mapInArrow(tokenize, "piece binary, n long, size long")


def _common(pieces: DataFrame, most: int, longest: int) -> dict[bytes, int]:
    """Sizes of the most frequent pre-tokens: ``most`` of them at most, each of up to ``longest`` bytes."""
    short = pieces.where(F.octet_length("piece") <= longest)
    level = F.floor(F.log2("n") * 16)
    left, cut = most, None
    for row in short.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if row["count"] > left:
            break
        left, cut = left - row["count"], row["level"]
    return {} if cut is None else {bytes(r["piece"]): r["size"] for r in short.where(level >= cut).select("piece", "size").toLocalIterator()}


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 common: int = 300_000, longest: int = 40) -> DataFrame:
    """One row ``(id, n_bytes, n_tokens)`` per row of ``docs``.

    Counts are those of the tokenizer's ``encode`` over the whole text, without
    added special tokens; its special strings inside a text count as it does.
    A null text counts as empty and has none. Repeated rows and null ids each keep
    their row, other columns are ignored, and no documents give no rows.

    The tokenizer must drop white space; a ValueError says if it doesn't.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.

    Sizes of the ``common`` most frequent pre-tokens of at most ``longest`` bytes
    go to all tasks, which add them up in place. All others are joined by
    pre-token; none of those is frequent enough to fill a task.
    """
    spark = docs.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    for probe in _PROBES:
        if len(_tokenizer(vocabulary).encode(probe, add_special_tokens=False)) != sum(_sizes(_tokenizer(vocabulary), pre_tokens(probe.encode()))):
            raise ValueError("token counts need a tokenizer that drops white space")
    folder = new_run_folder(spark, "token-counts")
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    _tokenized(_frequencies(texts), spark.sparkContext.broadcast(vocabulary)).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    known = spark.sparkContext.broadcast(_common(pieces, common, longest))
    rest_type = pa.list_(pa.struct([("piece", pa.binary()), ("n", pa.int64())]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = known.value
        for batch in batches:
            n_bytes, n_tokens, rest = [], [], []
            for text in batch.column(1):
                text = text.as_py() or b""
                total, other = 0, []
                for piece, n in Counter(pre_tokens(text)).items():
                    size = sizes.get(piece)
                    if size is None:
                        other.append({"piece": piece, "n": n})
                    else:
                        total += n * size
                n_bytes.append(len(text))
                n_tokens.append(total)
                rest.append(other)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(rest, rest_type)],
                                             ["id", "n_bytes", "n_tokens", "rest"])

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
     .mapInArrow(add_up, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long, rest array<struct<piece:binary,n:long>>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents"))
    counted = spark.read.parquet(f"{folder}/documents")
    rest = (counted.select("row", F.explode("rest").alias("r")).select("row", "r.piece", "r.n").join(pieces.select("piece", "size"), "piece")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("size")).alias("more")))
    return (counted.drop("rest").join(rest, "row", "left")
            .select("id", "n_bytes", (F.col("n_tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens")))
