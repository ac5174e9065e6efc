"""Phrases against plain counting of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from permitflow.llm.phrases import chunks_of, count_phrases, find_phrases, parse, rank_phrases
from permitflow.llm.queries import phrases_by_language

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(docs, longest):
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return f, n


def plain(docs, longest, least, most):
    f, n = plain_counts(docs, longest)
    rows = []
    for lang, counts in f.items():
        able = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in able.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= 80 * a for q, b in able.items() if inside(q)):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(rows)


def made_up(pick, n):
    """Texts of few words, so that phrases repeat."""
    words = ["an", "The", "of", "é", "xx", "\x1c", "b c", "a b", "d\te  f"]
    return ["".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", ", ", ".\n", "!?"]) for _ in range(pick.randrange(80))) for _ in range(n)]


def test_chunks_hold_every_phrase_once():
    pick = random.Random(2)
    for text in made_up(pick, 200) + ["a " * 500, "a", ",", ""]:
        parts = [c.split(b" ") for c in chunks_of(text.encode(), 3, 5)]
        joined = [w for c in parts for w in c[:-3]]
        assert [w.decode() for w in joined if w != b"\xff"] == re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", text.translate(LOWER))
        assert all(a[-3:] == (b + [b"\xff"] * 3)[:3] for a, b in zip(parts, parts[1:]))


@pytest.mark.parametrize("longest, least, most, spacing", [(4, 5, 2000, 6), (4, 30, 10, 32), (2, 3, 50, 1), (5, 8, 500, 1000)])
def test_matches_plain_counting(spark, longest, least, most, spacing):
    pick = random.Random(longest)
    texts = made_up(pick, 150)
    docs = [(pick.choice(["en", "fr", None, "und", ""]), t) for t in texts + texts[:40] * 3]
    docs += [("en", None), ("en", ""), ("xx", "only once"), ("fr", "of the " * 20000), (None, ".,;")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n long")
    got = find_phrases(frame, longest, least, most, spacing=spacing)
    assert sorted(map(tuple, got.collect())) == plain(docs, longest, least, most)


def test_full_buckets_change_nothing(spark):
    docs = [("en", t) for t in made_up(random.Random(1), 100)]
    chunks = parse(spark.createDataFrame(docs, "lang string, text string").selectExpr("lang", "cast(text as binary) as text"), 3, 8)
    few, many = (sorted(map(repr, count_phrases(chunks, 4, 5, buckets).collect())) for buckets in (1, 1 << 20))
    assert few == many


def test_products_beyond_64_bits(spark):
    a = 4 * 10**18
    counts = spark.createDataFrame([("en", None, 9 * 10**18), ("en", "x", a + 1), ("en", "y", a), ("en", "x y", a), ("en", "x y y", a * 4 // 5 - 1), ("en", "y y", a * 4 // 5)], "lang string, phrase string, n long")
    got = {r.phrase: (r.score, r.l, r.r) for r in rank_phrases(counts, 10, 80).collect()}
    assert got["x y"] == (2_000_000 * a // (2 * a + 1), a + 1, a) and got["x y y"] == (2_000_000 * (a * 4 // 5 - 1) // (2 * a), a, a)
    assert "y y" not in got


def test_no_documents(spark):
    assert find_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_job_on_documents(spark, data_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, phrases_by_language(spark, f"{data_root}/sf0.001").collect())) == plain(docs, 4, 30, 2000)
