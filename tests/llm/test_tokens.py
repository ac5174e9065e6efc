"""Token files: exact round trips against the tokenizer's own ids."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from permitflow.llm.tokens import WordIds, documents_of, pack, read_token_files, token_at, tokens_at, unpack, write_token_files


def test_levels_round_trip():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0), np.array([0]), np.array([255, 256, 65535, 65536, 2**32 - 1]), rng.integers(0, 49408, 5000), np.full(1024, 300)):
        levels = pack(ids)
        assert unpack(levels).tolist() == ids.tolist()
        assert [token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_files_hold_the_tokenizers_ids(spark, data_root, tmp_path):
    odd = [None, "", " ", "a", "It's 2024: naïve,café!! <|endoftext|> x<|startoftext|>y", "A\x1cB\x1f c d e​f", "ΟΔΟΣ ΣΑΣ. İstanbul",
           "été ́x ...a''s don't.", "日本語 テスト。", "x" * 3000, "word " * 20000, "#*$%&|<>\u0000\u0007 ½ ²"]
    docs = spark.createDataFrame([(i * 7 % 13, t, "c") for i, t in enumerate(odd)] + [(3, "twin", "c"), (3, "twin", "c"), (None, "no id", "c")],
                                 "doc_id long, text string, start string")
    real = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id + 100 as doc_id", "text", "lang as start")
    docs = docs.unionByName(real)
    write_token_files(docs, f"{tmp_path}/ids", run_ids=5000)
    runs = read_token_files(spark, f"{tmp_path}/ids")
    got = documents_of(runs).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in rows]
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    everything = [i for ids in want for i in ids]
    assert [r.start for r in got] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    picks = [0, 4999, 5000, 20001, len(everything) - 1]
    assert tokens_at(runs, [*picks, len(everything)]) == {p: everything[p] for p in picks}


def test_words_of_every_latin_letter():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words, pick = WordIds(tokenizer), random.Random(1)
    letters = [chr(n) for n in range(0x250) if chr(n).isalpha()]
    texts = letters + [f"a{c}b {c}{c} {c}li." for c in letters]
    texts += ["".join(pick.choices([*letters, " ", ".", "1", "\u0301", "'"], k=12)) for _ in range(20_000)]
    for text in texts:
        assert words.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/ids")
    assert documents_of(read_token_files(spark, f"{tmp_path}/ids")).count() == 0
