"""Chats as training text in which shared first turns appear once.

Conversations that begin with the same turns form a prefix tree. The tree is
written depth first, so every shared turn is there once. Each segment says at
which position of its conversations it begins and which earlier stretches of
the text it may attend to: exactly those of the turns before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|\n)")
_HEAD = re.compile(r"### ((?:[^\\\n]|\\#|\\.)*)\n", re.DOTALL)
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PACK = pa.schema([
    ("text", pa.string()),
    ("segments", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("parent", pa.int32()),
                                     ("attends", pa.list_(_SPAN)), ("loss", _SPAN)]))),
    ("conversations", pa.list_(pa.struct([("id", pa.string()), ("segment", pa.int32())])))])


def escape(text: str) -> str:
    """Put a backslash before every control string and backslash."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    head = escape(role).replace("\n", "\\\n")
    return f"### {head}\n{escape(text)}</turn>\n"


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    head = _HEAD.match(formatted)
    return unescape(head[1]), unescape(formatted[head.end():-len("</turn>\n")])


def pack(conversations: Iterator[tuple[str | None, list[tuple[str, str]]]], most: int) -> Iterator[dict]:
    """Write conversations that come in the order of their turns as packs of about ``most`` characters.

    A turn shared with the conversation before is not written again. A new
    pack begins with the whole conversation, so packs are read on their own.
    """
    parts, segments, found, path, size = [], [], [], [], 0
    for conversation, turns in conversations:
        if size >= most:
            yield {"text": "".join(parts), "segments": segments, "conversations": found}
            parts, segments, found, path, size = [], [], [], [], 0
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        del path[shared:]
        for role, text in turns[shared:]:
            formatted = format_turn(role, text)
            attends, position, parent = [], 0, -1
            if path:
                parent = path[-1][1]
                above = segments[parent]
                position, attends = above["position"] + above["end"] - above["start"], list(above["attends"])
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
            body = size + len(formatted) - len("</turn>\n") - len(escape(text))
            loss = {"start": body, "end": size + len(formatted) - len("</turn>\n")} if role == "assistant" else None
            path.append(((role, text), len(segments)))
            segments.append({"start": size, "end": size + len(formatted), "position": position, "parent": parent, "attends": attends, "loss": loss})
            parts.append(formatted)
            size += len(formatted)
        found.append({"id": conversation, "segment": path[-1][1]})
    if found:
        yield {"text": "".join(parts), "segments": segments, "conversations": found}


def format_chats(turns: DataFrame, most: int = 1 << 16, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Packs ``(text, segments, conversations)`` of all conversations.

    Positions and spans count characters of ``text``. Turns are ordered by
    number, nulls first, equal numbers by role and text; repeated rows are
    repeated turns. A null role or text counts as empty. Conversations are
    sorted by their turns' hashes and split by range, so even a first turn that
    a third of them share is spread over many tasks.
    """
    none = lambda c: F.coalesce(F.col(c), F.lit(""))
    whole = turns.groupBy(F.col(id_col).cast("string").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("turn"), none(role_col).alias("role"), none(text_col).alias("text")))).alias("turns"))
    ordered = (whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
               .repartitionByRange("path", "id").sortWithinPartitions("path", "id").select("id", "turns.role", "turns.text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i.as_py(), list(zip(r.as_py(), t.as_py()))) for b in batches for i, r, t in zip(*b.columns))
        for row in pack(rows, most):
            yield pa.RecordBatch.from_pylist([row], _PACK)

    span = "struct<start:long,end:long>"
    return ordered.mapInArrow(write, f"text string, segments array<struct<start:long,end:long,position:long,parent:int,attends:array<{span}>,"
                                     f"loss:{span}>>, conversations array<struct<id:string,segment:int>>")


def read_chats(packs: DataFrame) -> DataFrame:
    """One row ``(id, turns, learnt, formatted_chars)`` per conversation in the packs.

    ``learnt`` holds the unescaped texts under the loss mask.
    """
    schema = pa.schema([("id", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("learnt", pa.list_(pa.string())), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, segments, conversations = (batch.column(k)[row].as_py() for k in range(3))
                out = []
                for conversation in conversations:
                    last = segments[conversation["segment"]]
                    seen = "".join(text[a["start"]:a["end"]] for a in last["attends"]) + text[last["start"]:last["end"]]
                    path, at = [], conversation["segment"]
                    while at >= 0:
                        path.append(segments[at])
                        at = path[-1]["parent"]
                    turns = [read_turn(seen[s["position"]:s["position"] + s["end"] - s["start"]]) for s in reversed(path)]
                    out.append({"id": conversation["id"], "turns": [{"role": r, "text": t} for r, t in turns], "formatted_chars": len(seen),
                                "learnt": [unescape(text[s["loss"]["start"]:s["loss"]["end"]]) for s in reversed(path) if s["loss"]]})
                yield pa.RecordBatch.from_pylist(out, schema)

    return packs.select("text", "segments", "conversations").mapInArrow(
        read, "id string, turns array<struct<role:string,text:string>>, learnt array<string>, formatted_chars long")
