"""Importance resampling against plain Python over all rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from permitflow.llm.queries import benchmark_like_documents
from permitflow.llm.resampling import resample

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain(docs, target, percent, longest, buckets, least):
    count = lambda texts: Counter(b for t in texts for b in features(t, longest, buckets)[1])
    s, t = count(d[1] for d in docs), count(target)
    s_all, t_all = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text, longest, buckets)
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= least])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    ranks = {id(r): k for k, r in enumerate(able[:percent * len(able) // 100], 1)}
    return sorted((repr((*r[:4], ranks.get(id(r)))) for r in rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_plain_python(spark, longest):
    pick = random.Random(8)
    vocabulary = ["ab", "Cd", "éf", "a1", "z", "ÉF", "__", "日本"]
    make = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    docs = [(i, make(pick.randrange(40))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "!!"), (None, make(30)), (None, make(31)), (5, docs[5][1]), (5, docs[5][1]), (903, make(30000))]
    target = [make(9).replace("z", "ab") for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, position string")
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 25, longest, 50, 10)
    assert sorted(repr(tuple(r)) for r in got.collect()) == plain(docs, target, 25, longest, 50, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a", "x y")], "doc_id string, text string")
    none = docs.limit(0)
    found = resample(docs, none, 100, least_words=1).first()
    assert (found.id, found.n_features, found["rank"]) == ("a", 2, 1)
    assert found.weight == math.floor(1000 * math.log(10_002 / 20_000))
    assert resample(none, docs).count() == 0


def test_job_draws_a_tenth(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = benchmark_like_documents(spark, folder)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"] and {t for _, t in got.dtypes} == {"bigint"}
    assert sorted(repr(tuple(r)) for r in got.collect()) == plain(docs, target, 10, 1, 10_000, 20)
