"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from permitflow.llm.repeats import block_pieces, piece_runs, remove_repeats, suffix_order, window_hashes


def test_suffix_order():
    rng = np.random.default_rng(0)
    for letters, n in ((2, 300), (1, 50), (4, 1000), (256, 2000), (3, 1), (1, 2)):
        data = rng.integers(0, letters, n).astype(np.uint8)
        order = suffix_order(data, 16)
        assert sorted(order.tolist()) == list(range(n))
        starts = [data[i:i + 16].tobytes() for i in order]
        assert starts == sorted(starts)


def plain(docs, length):
    first = {}
    for i, text in docs:
        for k in range(len(text) - length + 1):
            w = text[k:k + length]
            first[w] = min(i, first.get(w, i))
    out = []
    for i, text in docs:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < i:
                gone[k:k + length] = [True] * length
        out.append((i, bytes(b for b, g in zip(text, gone) if not g), sum(g and not p for g, p in zip(gone, [False, *gone]))))
    return sorted(out)


def test_removes_what_earlier_documents_have(spark):
    pick = random.Random(6)
    make = lambda n, letters="abcdé ": "".join(pick.choice(letters) for _ in range(n))
    shared = [make(n) for n in (30, 50, 51, 90, 400)]
    docs = [(i, make(pick.randrange(120)) + pick.choice(shared) + make(20) + pick.choice(shared)[pick.randrange(9):] + make(9)) for i in range(120)]
    docs += [(200 + i, shared[4]) for i in range(20)] + [(300, "x" * 300), (301, "x" * 49), (302, "x" * 50), (303, "ab" * 80), (304, "ab" * 70)]
    docs += [(305, None), (306, ""), (307, make(49)), (-5, shared[3]), (400, "y" * 99 + make(60)), (400, "y" * 99)]
    frame = spark.createDataFrame([(i, t, "c") for i, t in docs], "doc_id long, text string, spans string")
    want = plain([(i, (t or "").encode()) for i, t in docs], 50)
    for block in (8 << 20, 3000):
        got = remove_repeats(frame, block_bytes=block).collect()
        assert sorted((r.id, bytes(r.kept), len(r.spans)) for r in got) == want
    lone = remove_repeats(spark.createDataFrame([(None, "z" * 99), (1, "z" * 99)], "doc_id long, text string")).collect()
    assert {len(r.kept) for r in lone} == {99}
    assert remove_repeats(frame.limit(0)).count() == 0


def test_a_passage_of_very_many_documents_is_sent_once():
    passage = b"What a third of all documents begin with, and a little more of it. "
    data, ends = passage * 5000, np.arange(1, 5001) * len(passage)
    hashes = np.unique(window_hashes(passage, 50))
    for crowded in (hashes[:0], hashes):
        pieces = block_pieces(data, ends, hashes, crowded, 50)
        assert len(pieces) <= len(passage) - 49 and {len(places) for places in pieces.values()} == {5000}
        assert sum(len(piece) - 49 for _, piece in pieces) == len(passage) - 49
    assert block_pieces(data, ends, hashes[:0], hashes[:0], 50) == {}


def test_runs_name_the_smallest_id_of_every_window():
    a, b = b"x" * 9 + b"abcdefgh" * 8, b"abcdefgh" * 8 + b"y" * 9
    runs = piece_runs({(1, a): 4, (1, b): 2, (2, a): 7}, 50)
    assert runs[1, b] == [(0, 24, 2)] and runs[2, a] == [(0, 24, 7)]
    assert runs[1, a] == [(0, 9, 4), (9, 24, 2)]


def test_small_blocks_and_crowded_hashes_give_the_same(spark, monkeypatch):
    from permitflow.llm import repeats
    passage = "What a third of all documents begin with, and a little more of it. "
    docs = [(i, passage * (i % 3 == 0) + hashlib.sha256(str(i).encode()).hexdigest()) for i in range(900)]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.id, bytes(r.kept), len(r.spans)) for r in got) == plain([(i, text.encode()) for i, text in docs], 50)
    few = spark.createDataFrame(docs, "doc_id long, text string")
    small = remove_repeats(few, block_bytes=4000).collect()
    assert sorted(small) == sorted(got)
    monkeypatch.setattr(repeats, "_CROWD", 2)
    assert sorted(remove_repeats(few, block_bytes=4000).collect()) == sorted(got)


def test_short_common_words_do_not_make_texts_meet():
    make = lambda seed: hashlib.sha256(seed.encode()).hexdigest().encode()
    common = b"of the United States"
    texts = [b"".join(make(f"{i} {k}")[:30] + common for k in range(200)) for i in range(2)]
    assert not np.intersect1d(*(window_hashes(text, 50) for text in texts)).size
