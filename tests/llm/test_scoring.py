"""Held-out accuracy of the quality and toxicity models, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from permitflow.llm import line_quality, toxicity
from permitflow.llm.scoring import labelled_sample, score_texts


@pytest.mark.parametrize("module, label, sample, least", [(line_quality, "quality", 1600, 0.97), (toxicity, "toxic", 3000, 0.97)])
def test_held_out_accuracy(spark, data_root, module, label, sample, least):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    model = module.fit(*labelled_sample(docs, labels.where("id % 3 > 0"), sample))
    held = labels.where("id % 3 = 0")
    got = score_texts(docs.join(held.select(F.col("id").alias("doc_id")), "doc_id"), model).join(held, "id").collect()
    english = {r.doc_id for r in docs.where("lang = 'en'").select("doc_id").collect()}
    everywhere = lambda r: True
    groups = [(0, everywhere), (1, everywhere)] if label == "quality" else [
        (0, everywhere), (1, lambda r: r.id in english), (1, lambda r: r.id not in english)]
    for value, belongs in groups:
        rows = [r for r in got if r.label == value and belongs(r)]
        assert np.mean([(r.score >= 0.5) == value for r in rows]) >= (least if len(rows) > 100 else 0.9)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "\n \n", None), (3, "w " * 200_000, "x"), (4, "x\n" * 20_000, "x")],
                                "doc_id long, text string, score string")
    assert [0 <= r.score <= 1 for r in score_texts(odd, model).collect()] == [True] * 6


def test_line_features_of_repeated_words():
    text, again = b"beta gamma delta", len(line_quality._SIGNS)
    alone, _, _ = line_quality.line_features([text])
    after, _, _ = line_quality.line_features([b"alpha beta", text])
    assert alone[0].tolist() == after[1].tolist()
    share = lambda t: line_quality.line_features([t])[0][0, again]
    assert share(b"word word more") == share(b"internationally internationally x") == 1 / 3
    assert share(b"internationally internationales x") == 0


@pytest.mark.parametrize("module", [line_quality, toxicity])
def test_nothing_to_learn_from(module):
    model = module.fit([], np.zeros(0))
    assert model([b"a b", b""]).tolist() == [0.5, 0.5]


def test_toxic_tone_spread_over_a_text():
    rng = np.random.default_rng(5)
    # Made-up words: toxic texts differ only in how often words begin with "grulm".
    words = ["".join(rng.choice(list("abdegilmnorstu"), 6)) for _ in range(3000)]
    marked = lambda share: " ".join("grulm" + w[:3] if rng.random() < share else w for w in rng.choice(words, 600)).encode()
    labels = np.arange(600) % 4 == 0
    model = toxicity.fit([marked(0.03 if toxic else 0.003) for toxic in labels], labels.astype(float))
    assert np.mean(model([marked(0.03) for _ in range(100)]) >= 0.5) > 0.95
    assert np.mean(model([marked(0.003) for _ in range(100)]) < 0.5) > 0.95


def test_unseen_misspellings_of_toxic_words():
    rng = np.random.default_rng(6)
    letters = list("abdegilmnorstu")
    # Made-up words throughout, the insults too.
    make = lambda n, size: ["".join(rng.choice(letters, size)) for _ in range(n)]
    plain, insults = make(3000, 7), make(12, 10)

    def misspelt(word):
        at = rng.integers(1, len(word) - 1)
        return word[:at] + rng.choice(["", "*", "x", word[at] * 2]) + word[at + 1:]

    def text(bad):
        words = [*rng.choice(plain, 100 - len(bad)), *bad]
        return " ".join(rng.permutation(words)).encode()

    labels = np.arange(800) % 4 == 0
    model = toxicity.fit([text(rng.choice(insults, 4) if toxic else []) for toxic in labels], labels.astype(float))
    assert np.mean(model([text([misspelt(w) for w in rng.choice(insults, 4)]) for _ in range(200)]) >= 0.5) > 0.9
    assert np.mean(model([text([]) for _ in range(200)]) < 0.5) > 0.97


def test_vectors_and_softmax_match_a_plain_average():
    texts = [b"grulm tide", b"tide lamp", b"Grulmer lamp", b"stone tide lamp"] * 50
    labels = np.array([1.0, 0.0, 1.0, 0.0] * 50)
    rng = np.random.default_rng(7)
    shares = rng.random((40, 5))
    vectors, layer, offsets = toxicity.train(shares, (shares[:, 0] > 0.5).astype(float))
    assert vectors.shape == (5, layer.shape[0]) and layer.shape[1] == len(offsets) == 2
    model = toxicity.fit(texts, labels)
    words = b"a grulm in a tide".split()
    grams = [(b" " + w + b" ")[k:k + n] for w in words for n in (3, 4, 5, 6) for k in range(len(w) + 3 - n)]
    data = lambda gram: np.frombuffer(gram, np.uint8)
    bucket = lambda gram: next(b[0] for n, (b, _) in zip((3, 4, 5, 6), toxicity._grams(data(gram + b" " * 6))) if n == len(gram))
    odds = sum(model.weight[bucket(g)] for g in grams) / (len(words) + toxicity._SMOOTH) + model.offset
    assert model([b" ".join(words)])[0] == pytest.approx(1 / (1 + np.exp(-odds)))
