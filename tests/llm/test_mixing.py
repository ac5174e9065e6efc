"""Source mixes: targets, totals near them, and limits on copies."""

from __future__ import annotations

import math
import random

import pytest

from permitflow.llm import mixing
from permitflow.llm.mixing import mix, source_targets


def test_targets_share_out_what_full_sources_leave():
    assert source_targets({"b": 100, "a": 100}) == pytest.approx({"a": 200 / 3, "b": 400 / 3})
    got = source_targets({"a": 1000, "b": 10, None: 10, "c": 500})
    assert got["b"] == 30 and got[None] == 30
    assert got["a"] == pytest.approx(1460 / 4) and got["c"] == pytest.approx(1460 * 3 / 4)
    assert source_targets({"a": 0, "b": 0}) == {"a": 0, "b": 0} and source_targets({}) == {}


def test_mix_meets_targets(spark):
    pick = random.Random(4)
    docs = [(i, pick.choice(["hot", "hot", "hot", "s1", "s2", None]), int(pick.paretovariate(1.1) * 20), "c") for i in range(3000)]
    docs += [(10_000 + i, "hot", 7, "c") for i in range(1500)] + [(i, "odd", s, "c") for i, s in ((1, None), (1, 0), (None, 5), (None, 5))]
    docs += [(i, "tiny", 3, None) for i in range(2)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, words long, copies string")
    got = mix(frame, "words").collect()
    assert len(got) == len(docs) and all(0 <= r.copies <= 3 for r in got)
    sizes = {}
    for _, source, size, _ in docs:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    targets = source_targets(sizes)
    for source, size in sizes.items():
        rows = [r for r in got if r.source == source]
        taken = sum(r["size"] * r.copies for r in rows)
        assert abs(taken - targets[source]) <= max(5, 0.01 * targets[source])
        assert all(r.source_size == size and r.target == pytest.approx(targets[source]) for r in rows)
        if targets[source] < 3 * size:
            assert sum(r["size"] * r.rate for r in rows) == pytest.approx(targets[source], rel=1e-4)
    assert sorted(map(str, mix(frame.repartition(5), "words").collect())) == sorted(map(str, got))


def test_large_sources_are_rounded_in_parts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_TASK_ROWS", 300)
    pick = random.Random(8)
    docs = [(i, "hot" if i % 3 else "b", pick.randrange(1, 900)) for i in range(6000)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, words long")
    got = mix(frame, "words").collect()
    assert len(got) == len(docs)
    for source in ("hot", "b"):
        rows = [r for r in got if r.source == source]
        assert sum(r["size"] * r.copies for r in rows) == pytest.approx(rows[0].target, rel=1e-3)


def test_rates_are_the_least_change_that_meets_the_target(spark):
    """Against a plain search: rates minimise relative entropy, so no shift of words between two documents lowers it."""
    sizes = [3, 10, 25, 60, 60, 200]
    docs = [(i, "a", s) for i, s in enumerate(sizes)] + [(100, "b", 400)]
    rows = {r.id: r for r in mix(spark.createDataFrame(docs, "doc_id long, source string, words long"), "words").collect()}
    target = rows[0].target
    low, high = -1.0, 1.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(s * min(math.exp(middle * s), 3) for s in sizes) < target else (low, middle)
    assert [rows[i].rate for i in range(len(sizes))] == pytest.approx([min(math.exp(low * s), 3) for s in sizes], rel=1e-4)
    cost = lambda rates: sum(r * math.log(r) - r + 1 for r in rates)
    best = [rows[i].rate for i in range(len(sizes))]
    for i in range(len(sizes)):
        for j in range(len(sizes)):
            moved = list(best)
            moved[i] += 1e-3 / sizes[i]
            moved[j] -= 1e-3 / sizes[j]
            assert max(moved) > 3 or cost(moved) >= cost(best) - 1e-6


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, source string, words long"), "words").count() == 0
