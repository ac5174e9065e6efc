"""Benchmark passages found by the shift-table search against a plain scan."""

from __future__ import annotations

import random

from permitflow.llm.decontaminate import find_benchmark_passages, words_of


def plain(text, items, window):
    words = words_of(text.encode() if text is not None else None)
    hit, named = set(), set()
    for item, other in items:
        w = words_of((other or "").encode())
        size = min(window, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    named.update([item] if item is not None else [])
    return len(words), len(hit), sorted(map(str, named))


def test_matches_plain_scan(spark):
    pick = random.Random(5)
    vocabulary = ["ab", "Cd", "éf", "a1", "z"]
    make = lambda n: pick.choice([" ", ", ", "\n"]).join(pick.choice(vocabulary) for _ in range(n))
    items = [(i, make(pick.choice([1, 3, 4, 5, 9]))) for i in range(12)] + [(3, "solo"), (None, "z z z z z"), (50, None), (51, "!!"), (52, "")]
    docs = [(i, make(pick.randrange(60)) + " " + (items[i % 12][1] or ""), "x") for i in range(40)]
    docs += [(40, None, "x"), (41, "", "x"), (42, "solo", "x"), (42, "solo", "x"), (None, "SOLO-solo", None), (43, make(5000), "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((repr(i), *plain(t, items, 4)) for i, t, _ in docs)
    for block_bytes in (1_000_000, 40):
        got = find_benchmark_passages(frame, bench, window=4, block_bytes=block_bytes).collect()
        assert sorted((repr(r.id), r.n_words, r.n_hit, r["items"]) for r in got) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(docs, none).collect()] == [(2, 0, [])]
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
