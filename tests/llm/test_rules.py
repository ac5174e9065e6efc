"""Quality rules: counts against plain Python, cutoffs against exact binomial sums."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from permitflow.llm.rules import apply_rules, binomial_tail, measures


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark, data_root):
    pick = random.Random(8)
    texts = [None, "", " \n\t", "a b c", "one\x0btwo\x0cthree four\u0085", "w " * 8, "w " * 9, "a b c d e f g h " * 2, "x\n x\nx\n\nx", "é#😀 <b>"]
    texts += [" ".join(pick.choice("ab") for _ in range(pick.randrange(80))) for _ in range(60)]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    frame = spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    got = {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measures(frame).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_binomial_tail(spark):
    cases = [(0, 10), (1, 10), (3, 100), (0, 0), (40, 1000), (60, 1000), (9, 9)]
    frame = spark.createDataFrame(cases, "k long, n long")
    for (k, n), (p,) in zip(cases, frame.select(binomial_tail(F.col("k"), F.col("n"), 0.05)).collect()):
        want = 1 if k > 0.05 * n else sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(want)


def test_cutoffs_spare_good_documents(spark):
    pick = random.Random(1)
    words = lambda sign: " ".join(pick.choice("abcdefgh") * pick.randrange(1, 9) + sign for _ in range(60))
    docs = [(i, words("%%%" if i % 5 == 0 else ""), "en" if i % 2 else None, None) for i in range(6000)]
    docs += [(9001, words("%%%"), "xx", None), (9002, words("%%%"), "en", None), (9002, words("%%%"), "en", None), (None, None, "en", None)]
    labels = [(i, i % 5 > 0) for i in range(6000)] + [(9001, True), (None, True), (9999, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, stratum string")
    got = apply_rules(frame, spark.createDataFrame(labels, "id long, good boolean")).collect()
    assert len(got) == len(docs)
    good = [r for r in got if r.id is not None and r.id < 6000 and r.id % 5]
    assert sum(bool(r.broken) for r in good) <= 0.05 * len(good)
    assert all("symbols_per_word" in r.broken for r in got if r.id is not None and r.id < 6000 and r.id % 5 == 0 or r.id == 9002)
    assert [r.broken for r in got if r.id in (9001, None)] == [[], []]
    empty = frame.limit(0)
    assert apply_rules(empty, spark.createDataFrame([], "id long, good boolean")).count() == 0
