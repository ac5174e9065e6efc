"""Near-duplicate groups against all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from permitflow.llm.simhash import fingerprint, near_duplicate_groups, near_links, trie_pairs


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for text in (None, "", " \n", "One", "a b c", "A b C d", "a b c d é f\x0bg", "a b " * 50):
        assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_trie_pairs_are_all_pairs():
    rng = np.random.default_rng(1)
    keys = np.unique(np.concatenate([rng.integers(0, 1 << 63, 50, np.uint64), np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 50, 300).astype(np.uint64))
                                     ^ (np.uint64(1) << rng.integers(0, 50, 300).astype(np.uint64))]))
    want = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))
            if keys[i] >> np.uint64(54) == keys[j] >> np.uint64(54) and np.bitwise_count(keys[i] ^ keys[j]) <= 3}
    got = [(int(i), int(j)) for left, right in trie_pairs(keys, 10, 3, block=64) for i, j in zip(left, right)]
    assert len(got) == len(set(got)) and {(min(p), max(p)) for p in got} == want


def test_groups(spark):
    pick = random.Random(2)
    base = [pick.choice("abcdefghij") * pick.randrange(1, 5) for _ in range(400)]
    docs = [(100 - i, " ".join([*base[:i * 7], "new", *base[i * 7 + 1:]]), "c") for i in range(30)]
    docs += [(200 + i, f"other text number {i} {pick.random()}", None) for i in range(30)]
    docs += [(7, None, "c"), (8, "", "c"), (9, "same few words", "c"), (9, "same few words", "c"), (5, "SAME few\twords", "c")]
    got = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string, fingerprint string")).collect()
    assert len(got) == len(docs)
    prints = {i: plain_fingerprint(t) for i, t, _ in docs}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.id: r.group_id for r in got} == group
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_group_stays_linear(spark):
    values = [(int(np.uint64(sum(1 << b for b in range(11) if i >> b & 1)).view(np.int64)),) for i in range(2048)]
    links = near_links(spark.createDataFrame(values, "fingerprint long"), 4)
    assert links.count() < 15 * 2048
