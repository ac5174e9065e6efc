"""Removing passages that an earlier document already has.

A passage is ``length`` bytes. Every such window of a text belongs to the
smallest hash among the short byte strings inside it, so equal windows always
meet under the same hash. Documents are handled in blocks of a few megabytes.
A block first sends out its different hashes, then, for those that other texts
have too, each different stretch of text once. A suffix array over the stretches
of a hash, built by induced sorting, puts equal windows side by side. Only places
and the smallest ids come back, so a passage of very many documents costs one row
a block, and texts are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRAM = 24  # shorter strings recur by chance, and the more so the more texts there are
_HASH_BYTES = 6
_SLICE = 1 << 20
_LOAD = 4 << 20
_CROWD = 20_000  # stretches with one hash from which its windows are told apart by further hashes
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", _SPANS)])
_HASHES = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary()), ("times", pa.binary())])
_SHARED = pa.schema([("block", pa.int64()), ("hashes", pa.binary()), ("crowded", pa.binary())])
_PIECES = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("facts", pa.binary()), ("places", pa.binary()), ("pieces", pa.binary())])
_RUNS = pa.schema([("block", pa.int64()), ("runs", pa.binary())])


def window_hashes(text: bytes, length: int, seed: int = 0) -> np.ndarray:
    """For every window of ``length`` bytes the smallest hash of a 24-byte string in it."""
    if len(text) < length:
        return np.zeros(0, np.int64)
    code, power = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size * 2 <= _GRAM:
        code = code[:-size] * power + code[size:]
        power, size = power * power, 2 * size
    code = code[:size - _GRAM] * power + code[_GRAM - size:]
    code ^= np.uint64(seed)
    code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    code ^= code >> np.uint64(32)
    width, size = length - _GRAM + 1, 1
    while size * 2 <= width:
        code = np.minimum(code[:-size], code[size:])
        size *= 2
    rest = width - size
    code = np.minimum(code[:len(code) - rest], code[rest:]) if rest else code
    return (code & np.uint64((1 << 8 * _HASH_BYTES) - 1)).view(np.int64)


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    hashes = np.zeros((len(data) // _HASH_BYTES, 8), np.uint8)
    hashes[:, :_HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _HASH_BYTES)
    return hashes.view(np.int64).ravel()


def stretches(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first window, number of windows and text of every run of windows with the same hash.

    ``data`` are texts of at least ``length`` bytes on end. Runs stay within one
    text and are also cut at every million bytes, so that long texts take no
    more memory than short ones.
    """
    edges, found = np.concatenate([ends, ends - length + 1]), []
    for low in range(0, len(data) - length + 1, _SLICE):
        value = window_hashes(data[low:low + _SLICE + length - 1], length)
        change = np.append(True, value[1:] != value[:-1])
        change[edges[(edges > low) & (edges < low + len(value))] - low] = True
        first = np.flatnonzero(change)
        found.append((value[first], first + low, np.diff(np.append(first, len(value)))))
    value, first, count = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    text = np.searchsorted(ends, first, "right")
    inside = first + length <= ends[text]
    return value[inside], first[inside], count[inside], text[inside]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``data`` sorted by their first ``depth`` bytes.

    Suffixes that rise right after a fall are sorted outright; they settle the
    rest. Going up the byte values, each sorted suffix queues the one that
    starts a byte earlier if that one falls, under its own first byte; going
    back down, the same is done for those that rise. Whole queues move at once.
    """
    n = len(data)
    value = np.append(data.astype(np.int16) + 1, 0)
    change = np.flatnonzero(value[1:] != value[:-1])
    after = change[np.searchsorted(change, np.arange(n))]
    rises = np.append(value[after] < value[after + 1], True)
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    words = np.ndarray(n + depth, ">u8", np.concatenate([data, np.zeros(depth + 8, np.uint8)]), strides=(1,))
    seeds = seeds[::-1].copy()  # of equal ones the later comes first
    tied, group = np.arange(len(seeds)), np.zeros(len(seeds), np.int64)
    for k in range(0, depth, 8):
        word = words[seeds[tied] + k].astype(np.uint64)
        by = np.lexsort([word, group]) if k else np.argsort(word, kind="stable")
        seeds[tied], word, group = seeds[tied[by]], word[by], group[by]
        new = np.concatenate([[True], (word[1:] != word[:-1]) | (group[1:] != group[:-1]), [True]])
        several = ~(new[:-1] & new[1:])
        tied, group = tied[several], np.cumsum(new[:-1])[several]
        if not len(tied):
            break
    by_value = lambda order: np.split(order, np.searchsorted(value[order], np.arange(1, 257)))

    def induce(given: list[np.ndarray], rising: bool) -> list[np.ndarray]:
        queues: list[list[np.ndarray]] = [[] for _ in range(257)]

        def queue(order: np.ndarray, own: int) -> np.ndarray:
            before = order[order > 0] - 1
            before = before[rises[before] == rising]
            first = value[before]
            for other in np.unique(first[first != own]):
                queues[other].append(before[first == other])
            return before[first == own]

        settled = []
        for own in range(256, -1, -1) if rising else range(257):
            level, levels = np.concatenate([np.zeros(0, np.int64), *queues[own]]), []
            while len(level):
                levels.append(level)
                level = queue(level, own)
            settled.append(np.concatenate([np.zeros(0, np.int64), *levels]))
            queue(given[own][::-1] if rising else given[own], own)
        return settled[::-1] if rising else settled

    falling = induce(by_value(seeds), False)
    rising = induce(falling, True)
    return np.concatenate([part for f, r in zip(falling, rising) for part in (f, r[::-1])])


def window_owners(pieces: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window of every piece the smallest owner of a piece that has it.

    Given as runs of windows with the same one: piece, first window, end and owner.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    window = np.arange(len(data)) + length <= ends[piece]
    order = suffix_order(data, length)
    order = order[window[order]]
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    same = np.arange(1, len(order))
    for k in [length - 8, *range(0, length - 8, 8)]:  # neighbours mostly differ at the end
        same = same[words[order[same] + k] == words[order[same - 1] + k]]
    new = np.ones(len(order), bool)
    new[same] = False
    groups = np.flatnonzero(new)
    least = np.zeros(len(data), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owners[piece[order]], groups), np.diff(np.append(groups, len(order))))
    window = np.flatnonzero(window)
    piece, least = piece[window], least[window]
    first = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (least[1:] != least[:-1])))
    place = window - (ends - sizes)[piece]
    return piece[first], place[first], place[np.append(first[1:], len(window)) - 1] + 1, least[first]


def piece_runs(pieces: dict[tuple[int, bytes], int], length: int) -> dict[tuple[int, bytes], list[tuple[int, int, int]]]:
    """Runs ``(first window, end, smallest id)`` of each piece, given as ``(hash, piece): smallest id``.

    A piece that is the only one under its hash is one run.
    """
    runs: dict[tuple[int, bytes], list[tuple[int, int, int]]] = {}
    load: list[tuple[int, bytes]] = []

    def settle() -> None:
        owners = np.array([pieces[key] for key in load])
        for at, first, end, own in zip(*(part.tolist() for part in window_owners([piece for _, piece in load], owners, length))):
            runs.setdefault(load[at], []).append((first, end, own))
        load.clear()

    keys, size, at = sorted(pieces), 0, 0
    while at < len(keys):
        end = at + 1
        while end < len(keys) and keys[end][0] == keys[at][0]:
            end += 1
        if end == at + 1:
            runs[keys[at]] = [(0, len(keys[at][1]) - length + 1, pieces[keys[at]])]
        else:
            load += keys[at:end]
            size += sum(len(piece) for _, piece in keys[at:end])
        if size >= _LOAD:
            settle()
            size = 0
        at = end
    if load:
        settle()
    return runs


def _parts(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Splits hashes evenly: every part that occurs, with the positions of its hashes."""
    part = ((hashes.view(np.uint64) & np.uint64(0xFFFFFFFF)) * np.uint64(parts)) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    own, first = np.unique(part[order], return_index=True)
    return zip(own.tolist(), np.split(order, first[1:]))


def _different(table: pa.Table) -> tuple[dict[bytes, int], bytes, np.ndarray]:
    """A block's different texts in a fixed order with their smallest ids, the texts on end and where each ends."""
    least: dict[bytes, int] = {}
    for owner, text in zip(table["id"].to_pylist(), table["text"].to_pylist()):
        least[text] = min(owner, least.get(text, owner))
    least = dict(sorted(least.items()))
    return least, b"".join(least), np.cumsum([len(text) for text in least])


def _joined(column: pa.ChunkedArray) -> bytes:
    return b"".join(v for v in column.to_pylist() if v)


def _earlier(table: pa.Table) -> dict[bytes, int]:
    """Smallest ids of texts that several blocks have, by digest."""
    return {d: i for d, i in zip(table["digest"].to_pylist(), table["least"].to_pylist()) if d}


def block_pieces(data: bytes, ends: np.ndarray, shared: np.ndarray, crowded: np.ndarray, length: int) -> dict[tuple[int, bytes], list[int]]:
    """Every different stretch under a shared hash, with all its places in the block.

    Where very many stretches have a hash, two more hashes of each window split it up.
    """
    pieces: dict[tuple[int, bytes], list[int]] = {}
    value, first, count, _ = stretches(data, ends, length)
    pick = np.isin(value, shared)
    value, first, count = value[pick], first[pick], count[pick]
    for v, f, c, split in zip(value.tolist(), first.tolist(), count.tolist(), np.isin(value, crowded).tolist()):
        piece = data[f:f + c + length - 1]
        if not split:
            pieces.setdefault((v, piece), []).append(f)
            continue
        finer = window_hashes(piece, length, 1 << 40) * 31 + window_hashes(piece, length, 1 << 50) + v
        starts = np.flatnonzero(np.append(True, finer[1:] != finer[:-1]))
        for own, low, high in zip(finer[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), c]):
            pieces.setdefault((own, piece[low:high + length - 1]), []).append(f + low)
    return pieces


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """One row ``(id, n_bytes, kept, spans)`` per document.

    ``spans`` are the maximal byte ranges covered by windows of ``length``
    bytes that also start in a document with a smaller id, ``kept`` the bytes
    outside them. A null text is empty. Rows that share an id are one document
    to this rule, so they lose nothing to each other, and rows without an id
    stay whole. A task holds about ``block_bytes`` of text at a time, or one
    longer document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    compared = F.col("id").isNotNull() & (F.octet_length("text") >= length)
    blocks = texts.where(compared).withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))
    copies = (blocks.groupBy(F.unhex(F.sha2("text", 256)).alias("digest")).agg(F.min("id").alias("least"), F.collect_set("block").alias("blocks"))
              .where(F.size("blocks") > 1).select(F.explode("blocks").alias("block"), "digest", "least"))

    def outline(table: pa.Table) -> pa.Table:
        _, data, ends = _different(table)
        value, _, _, text = stretches(data, ends, length)
        order = np.argsort(value, kind="stable")
        value, text = value[order], text[order]
        once = np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))
        alone = np.unique(value[once], return_counts=True)[1] == 1
        value, times = np.unique(value, return_counts=True)
        times = np.where(alone, 1, times).astype(np.uint32)  # what one text alone repeats is not shared
        return pa.Table.from_pylist([{"part": part, "block": table["block"][0].as_py(), "hashes": _packed(value[at]), "times": times[at].tobytes()}
                                     for part, at in _parts(value, parts)], _HASHES)

    def meet(table: pa.Table) -> pa.Table:
        sent = [_unpacked(v) for v in table["hashes"].to_pylist()]
        _, at = np.unique(np.concatenate(sent), return_inverse=True)
        uses = np.bincount(at, np.frombuffer(b"".join(table["times"].to_pylist()), np.uint32))[at]
        cuts = np.cumsum([len(v) for v in sent])[:-1]
        return pa.Table.from_pylist([{"block": block, "hashes": _packed(v[n > 1]), "crowded": _packed(v[n >= _CROWD])}
                                     for block, v, n in zip(table["block"].to_pylist(), sent, np.split(uses, cuts)) if (n > 1).any()], _SHARED)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return _PIECES.empty_table()
        least, data, ends = _different(table)
        earlier = _earlier(answers)
        first_here = np.array([earlier.get(hashlib.sha256(text).digest(), own) >= own for text, own in least.items()])
        starts, owners = ends - [len(text) for text in least], np.array(list(least.values()))
        kept = np.flatnonzero(first_here)
        # Copies of a text in another block are left out; places still count from the start of the block.
        sizes = (ends - starts)[kept]
        shift = starts[kept] - (np.cumsum(sizes) - sizes)
        own_ends = np.cumsum(sizes)
        found = block_pieces(b"".join(data[starts[k]:ends[k]] for k in kept), own_ends, _unpacked(_joined(answers["hashes"])), _unpacked(_joined(answers["crowded"])), length)
        if not found:
            return _PIECES.empty_table()
        keys, counts = list(found), np.array([len(p) for p in found.values()])
        places = np.fromiter((p for ps in found.values() for p in ps), np.int64)
        text = np.searchsorted(own_ends, places, "right")
        places, begin = places + shift[text], np.cumsum(counts) - counts
        owner = owners[kept][text]
        facts = np.stack([np.array([v for v, _ in keys]), np.array([len(p) for _, p in keys]), counts,
                          np.minimum.reduceat(owner, begin), np.maximum.reduceat(owner, begin)], 1)
        piece_places = np.split(places, begin[1:])
        return pa.Table.from_pylist([{"part": part, "block": table["block"][0].as_py(), "facts": facts[at].tobytes(),
                                      "places": np.concatenate([piece_places[k] for k in at.tolist()]).tobytes(),
                                      "pieces": b"".join(keys[k][1] for k in at.tolist())} for part, at in _parts(facts[:, 0].copy(), parts)], _PIECES)

    def compare(table: pa.Table) -> pa.Table:
        least: dict[tuple[int, bytes], int] = {}
        sent = []
        for block, facts, places, data in zip(*(table[name].to_pylist() for name in ("block", "facts", "places", "pieces"))):
            at, entries, places = 0, [], np.frombuffer(places, np.int64).tolist()
            begin = 0
            for value, size, count, low, high in np.frombuffer(facts, np.int64).reshape(-1, 5).tolist():
                key = value, data[at:at + size]
                least[key] = min(low, least.get(key, low))
                entries.append((key, high, places[begin:begin + count]))
                at, begin = at + size, begin + count
            sent.append((block, entries))
        runs = piece_runs(least, length)
        out = []
        for block, entries in sent:
            found = [(p + first, p + end, own) for key, high, places in entries for first, end, own in runs[key] if own < high for p in places]
            if found:
                out.append({"block": block, "runs": np.array(found, np.int64).tobytes()})
        return pa.Table.from_pylist(out, _RUNS)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        least, data, ends = _different(table)
        earlier = _earlier(answers)
        owners = np.array(list(least.values()))
        start, end, own = np.frombuffer(_joined(answers["runs"]), np.int64).reshape(-1, 3).T
        repeated = own < owners[np.searchsorted(ends, start, "right")]
        depth = np.bincount(start[repeated], minlength=len(data) + 1) - np.bincount(end[repeated] + length - 1, minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        place = dict(zip(least, ends.tolist()))
        out = []
        for owner, text in zip(table["id"].to_pylist(), table["text"].to_pylist()):
            if min(least[text], earlier.get(hashlib.sha256(text).digest(), owner)) < owner:
                out.append({"id": owner, "n_bytes": len(text), "kept": b"", "spans": [{"start": 0, "end": len(text)}]})
                continue
            lost = gone[place[text] - len(text):place[text]]
            edge = np.flatnonzero(np.diff(lost.astype(np.int8), prepend=0, append=0)).tolist()
            bounds = [0, *edge, len(text)]
            out.append({"id": owner, "n_bytes": len(text), "kept": b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
                        "spans": [{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2])]})
        return pa.Table.from_pylist(out, _RESULT)

    by_block = blocks.groupBy("block")
    shared = (by_block.applyInArrow(outline, "part long, block long, hashes binary, times binary")
              .groupBy("part").applyInArrow(meet, "block long, hashes binary, crowded binary"))
    runs = (by_block.cogroup(shared.unionByName(copies, allowMissingColumns=True).groupBy("block"))
            .applyInArrow(cut, "part long, block long, facts binary, places binary, pieces binary")
            .groupBy("part").applyInArrow(compare, "block long, runs binary"))
    result = "id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"
    removed = by_block.cogroup(runs.unionByName(copies, allowMissingColumns=True).groupBy("block")).applyInArrow(remove, result)
    whole = texts.where(~compared).select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").alias("kept"),
                                          F.from_json(F.lit("[]"), "array<struct<start:long,end:long>>").alias("spans"))
    return removed.unionByName(whole)
