"""Token counts against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from permitflow.llm.queries import document_token_counts
from permitflow.llm.token_counts import count_tokens

# Made-up texts with signs, marks and control strings in odd places.
ODD = [None, "", " \n\t", "a", "It's 2024: naïve,café!! <|endoftext|> x<|startoftext|>y. <|endoftext|>.", "A\x1cB\x1f c d e​f", "ΟΔΟΣ ΣΑΣ. İstanbul Ə Ɔ",
       "été, ́x ...a''s don't.'s x,́ y,", "日本語 テスト。　x y\u0085z", "x" * 30000, "word, " * 50000, "#*$%&|<>\u0000\u0007 ½ ² 12,5. 3.!?"]


def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("common", [300_000, 300, 0])
def test_equals_the_tokenizer(spark, data_root, common):
    pick = random.Random(4)
    signs = "aB é1,.!?;:'-<|> \n\t ́Əsİ"
    texts = ODD + ["".join(pick.choices(signs, k=pick.randrange(60))) for _ in range(1500)]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    rows = [(i // 2 if i % 7 else None, t, "x") for i, t in enumerate(texts)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    got = [tuple(r) for r in count_tokens(docs, common=common).collect()]
    want = [(i, len((t or "").encode()), n) for (i, t, _), n in zip(rows, encoded([t for _, t, _ in rows]))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_documents(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_refuses_tokenizers_that_keep_white_space(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    with pytest.raises(ValueError):
        count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_job_marks_long_documents(spark, tmp_path):
    texts = ["a " * 2048, "a " * 2049, None, "<|endoftext|>"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_token_counts(spark, str(tmp_path)).collect()}
    assert got == {0: (4096, 2048, False), 1: (4098, 2049, True), 2: (0, 0, False), 3: (13, 1, False)}
