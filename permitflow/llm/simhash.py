"""SimHash fingerprints and their near-duplicate groups.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles, so documents that share most shingles differ in few bits. Similar
fingerprints are found with a self-join of a binary trie: pairs of trie nodes
descend together, add up the bits in which their prefixes differ, and are
dropped once that sum exceeds the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.operators.graph import connected_components
from permitflow.session import materialize

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of one text, 0 when it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text shorter than one shingle counts as a single shingle.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[shingle_words - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e - 1], _SEED) for s, e in zip(starts, last)), ">u8", len(last))
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, fingerprint)`` per document; the fingerprint is a signed long."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    return source.mapInArrow(of, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def _pieces(n: int) -> list[tuple[int, int]]:
    """``n`` nearly equal (first bit, width) pieces of a fingerprint."""
    edges = [64 * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _reorder(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """Move the bit pieces of each value so that they follow one another in ``order``."""
    out = np.zeros_like(values)
    for first, width in order:
        piece = (values >> np.uint64(64 - first - width)) & np.uint64((1 << width) - 1)
        out = (out << np.uint64(width)) | piece
    return out


def trie_pairs(keys: np.ndarray, prefix_bits: int, max_bits: int, block: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct ``keys`` that agree in the first
    ``prefix_bits`` bits and differ in at most ``max_bits`` of the others.

    A trie node is a range of the sorted keys with a common prefix. All pairs
    of a block go down one bit together; later blocks wait on a stack, so
    memory stays bounded however many keys are alike.
    """
    starts = np.flatnonzero(np.diff(keys >> np.uint64(64 - prefix_bits), prepend=~keys[:1] >> np.uint64(64 - prefix_bits)))
    ends = np.append(starts[1:], len(keys))
    keep = ends - starts > 1
    roots = np.stack([starts[keep], ends[keep], starts[keep], ends[keep], np.zeros(keep.sum(), np.int64)])
    ones = [np.concatenate([[0], np.cumsum(keys >> np.uint64(63 - bit) & np.uint64(1), dtype=np.int32)])
            for bit in range(prefix_bits, 64)]
    stack = [(prefix_bits, roots)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > block:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, far = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            left, right = a[single], b[single]
            near = np.bitwise_count(keys[left] ^ keys[right]) <= max_bits
            yield left[near], right[near]
            a, a_end, b, b_end, far = pairs[:, ~single]
        if not len(a):
            continue
        count = ones[bit - prefix_bits]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, far]),
            np.stack([a_mid, a_end, b_mid, b_end, far]),
            np.stack([a, a_mid, b_mid, b_end, far + 1]),
            np.stack([a_mid, a_end, b, b_mid, far + 1])[:, ~same],
        ], axis=1)
        a, a_end, b, b_end, far = children
        alive = (a_end > a) & (b_end > b) & (far <= max_bits) & ~((a == b) & (a_end - a == 1))
        stack.append((bit + 1, children[:, alive]))


def _stars(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the pairs connect it to."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints differing in at most
    ``max_bits`` bits into the same components as all such pairs would.

    ``prints`` has a column ``fingerprint`` of distinct longs. Of
    ``max_bits + 2`` pieces two must agree, so each fingerprint goes to one
    partition per choice of two pieces, where the trie join starts below the
    agreeing prefix. A partition returns a star per group it finds, which
    keeps the links of a large group of copies linear in its size.
    """
    pieces = _pieces(max_bits + 2)
    orders = [[pieces[i], pieces[j], *(p for k, p in enumerate(pieces) if k not in (i, j))]
              for i, j in combinations(range(len(pieces)), 2)]

    def prefix(order: list[tuple[int, int]]):
        parts = [F.shiftrightunsigned("fingerprint", 64 - first - width).bitwiseAND((1 << width) - 1) for first, width in order[:2]]
        return F.shiftleft(parts[0], order[1][1]).bitwiseOR(parts[1])

    choices = F.array(*[F.struct(F.lit(k).alias("choice"), prefix(order).alias("prefix")) for k, order in enumerate(orders)])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := list(batches)):
            return
        table = pa.Table.from_batches(rows)
        values = table.column(0).to_numpy().view(np.uint64)
        choice = table.column(1).to_numpy()
        for k in np.unique(choice):
            order = orders[k]
            own = values[choice == k]
            keys = _reorder(own, order)
            rank = np.argsort(keys)
            own, keys = own[rank].view(np.int64), keys[rank]
            root = np.arange(len(keys))
            for left, right in trie_pairs(keys, order[0][1] + order[1][1], max_bits):
                root = _stars(np.concatenate([left, np.arange(len(keys))]), np.concatenate([right, root]), len(keys))
            linked = np.flatnonzero(root != np.arange(len(keys)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(own[root[linked]]), pa.array(own[linked])], ["a", "b"])

    return (prints.select("fingerprint", F.explode(choices).alias("c"))
            .repartition("c.choice", "c.prefix").select("fingerprint", "c.choice")
            .mapInArrow(join, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, fingerprint, group_id)`` per document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``group_id`` is the smallest id reachable over links,
    the document's own if it has none. Texts that are null, empty or without
    words have fingerprint 0 and are linked like any other. Repeated rows stay.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    links = materialize(near_links(prints.select("fingerprint"), max_bits))
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    parts = connected_components(ends, links).toDF("fingerprint", "part")
    smallest = (parts.join(prints, "fingerprint").groupBy("part").agg(F.min("first_id").alias("linked_id")))
    grouped = prints.join(parts.join(smallest, "part"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("group_id"))
    return marked.join(grouped, "fingerprint").select("id", "fingerprint", "group_id")
