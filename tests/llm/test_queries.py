"""What the corpus queries report, against plain Python over small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from permitflow.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up texts: shared passages, copies, nulls, empty, odd letters and one long text."""
    pick = random.Random(3)
    words = ["tide", "Stone", "lamp", "río", "naïve", "Əli", "42", "x#y", "…", "harbour", "the", "of", "slow", "中文", "a"]
    make = lambda n: " ".join(pick.choice(words) for _ in range(n))
    items = [(f"i{k}", make(n)) for k, n in enumerate((30, 13, 14, 5, 0, 40))] + [("i9", None)]
    texts = [make(pick.randrange(80)) for _ in range(40)]
    texts += [make(9) + " " + items[k][1].upper() + "\n" + make(5) for k in (0, 1, 2, 5)] + [texts[3], texts[3] + " end", None, "", " \t\n", make(9000)]
    docs = [(k * 7 % 101, text, pick.choice(["de", "en", None]), pick.choice(["web", "web", "books", None])) for k, text in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, sorted((i, text or "", source) for i, text, _, source in docs), [(i, text or "") for i, text in items]


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_repeated_passages(spark, tables):
    root, docs, _ = tables
    seen, want = set(), []
    for i, text, _ in docs:
        data = text.encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((i, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    assert rows(queries.repeated_passages(spark, root), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_benchmark_contamination(spark, tables):
    root, docs, items = tables
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for k in range(max(len(words) - 12, min(len(words), 1))):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(item)
    want = []
    for i, text, _ in docs:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k:k + n])):
                    found |= own
                    hit |= set(range(k, k + n))
        want.append((i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), 0 < len(words) <= 20 * len(hit)))
    assert rows(queries.benchmark_contamination(spark, root), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
    assert any(w[5] for w in want) and not all(w[5] for w in want)


def test_token_files_and_counts(spark, tables):
    root, docs, _ = tables
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    want, counts, start = [], [], 0
    for i, text, _ in docs:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        counts.append((i, len(text.encode()), len(ids) - 1, len(ids) - 1 > 2048))
        start += len(ids)
    assert rows(queries.tokenized_corpus(spark, root), "doc_id", "start", "n_tokens", "ids_crc32") == want
    assert rows(queries.document_token_counts(spark, root), "doc_id", "n_bytes", "n_tokens", "over_limit") == counts


def test_near_duplicates(spark, tables):
    root, docs, _ = tables
    prints = {}
    for i, text, _ in docs:
        words = SPACED.findall(lower(text))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    want = sorted((i, f"{prints[i]:016x}", group[i]) for i in prints)
    assert rows(queries.near_duplicates(spark, root), "doc_id", "fingerprint", "component_id") == want


def test_source_mix(spark, tables):
    root, docs, _ = tables
    got = {r.doc_id: r for r in queries.source_mix(spark, root).collect()}
    size, taken = Counter(), Counter()
    for i, text, source in docs:
        assert got[i].size == len(SPACED.findall(text)) and got[i].taken <= 3 * got[i].size
        size[source] += got[i].size
        taken[source] += got[i].taken
    weights, left, target = {"books": 1, "web": 2, None: 3}, sum(size.values()), {}
    while over := [s for s in weights if s not in target and left * weights[s] / sum(w for t, w in weights.items() if t not in target) > 3 * size[s]]:
        target |= {s: 3 * size[s] for s in over}
        left = sum(size.values()) - sum(target.values())
    free = sum(w for s, w in weights.items() if s not in target)
    target |= {s: left * w / free for s, w in weights.items() if s not in target}
    for i, _, source in docs:
        assert got[i].source_size == size[source] and got[i].target == pytest.approx(target[source])
    longest = max(r.size for r in got.values())
    assert all(abs(taken[s] - target[s]) <= longest for s in target)


@pytest.mark.parametrize("job, parts, part", [(queries.document_quality, 3, 1), (queries.document_toxicity, 5, 0)])
def test_scores_never_use_held_out_labels(spark, tables, tmp_path, job, parts, part):
    root, docs, _ = tables
    held = {i: zlib.crc32(str(i).encode()) % parts == part for i, _, _ in docs}
    results = []
    for name, flip in (("as_is", 0), ("flipped", 1)):
        folder = str(tmp_path / name)
        spark.read.parquet(f"{root}/documents.parquet").write.parquet(f"{folder}/documents.parquet")
        labels = [(i, i % 2 ^ (flip & held[i]), i % 2 ^ (flip & held[i])) for i in held]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        results.append(rows(job(spark, folder), "doc_id", "held_out", "score", "predicted"))
    assert results[0] == results[1]
    assert [(i, h, p) for i, h, _, p in results[0]] == [(i, held[i], int(s >= 0.5)) for i, _, s, _ in results[0]]
    assert len(results[0]) == len(docs) and all(0 <= s <= 1 for _, _, s, _ in results[0])
