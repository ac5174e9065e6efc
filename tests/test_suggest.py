"""Proposed corrections against comparing every permit with every address."""

from __future__ import annotations

import random
import re
import tempfile

import pytest

from permitflow.operators.overrides import normalize_overrides
from permitflow.operators.suggest import suggest_overrides
from permitflow.plans import locating, stored
from permitflow.sources.readers import read_overrides
from permitflow.sources.tables import read_table
from tests.conftest import rows_of


def compared(text):
    words = re.sub(r"[\s   ]+", " ", text.upper()).strip().split(" ")
    for i, word in enumerate(words):
        if word in ("UNIT", "APT") or word.startswith("#"):
            return " ".join(words[:i])
    return " ".join(words)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(located, overrides, addrs, max_edits):
    listed = {r.permit_number.strip(" \t") for r in overrides}
    placed = {r.permit_number for r in located if r.x is not None}
    known = [(compared(a.fulladdress), a.fulladdress, a.parcelid) for a in addrs if a.fulladdress is not None]
    best = {}
    for r in located:
        if r.permit_number in placed or r.permit_number in listed or r.address is None:
            continue
        own = compared(r.address)
        number = own.split(" ")[0]
        if not re.fullmatch("[0-9]+", number):
            continue
        for text, full, parcel in known:
            if text.split(" ")[0] == number and abs(len(text) - len(own)) <= max_edits and (d := distance(own, text)) <= max_edits:
                found = (d, full.encode(), parcel, r.address.encode())
                best[r.permit_number] = min(best.get(r.permit_number, found), found)
    return sorted((p, full.decode(), parcel, d, own.decode()) for p, (d, full, parcel, own) in best.items())


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_random_addresses(spark, max_edits):
    pick = random.Random(max_edits)
    street = lambda: "".join(pick.choices("ABé", k=pick.randrange(5))) + pick.choice(["", " ST", " st ", " ST", " ST UNIT 4", " ST #4 B", " APTA", " APT"])
    make = lambda: f"{pick.choice(['1', '12', '012', 'X', ' 12'])} {street()}"
    located = spark.createDataFrame([(f"P{i % 90}", make() if i % 11 else None, 1.0 if i % 17 == 0 else None) for i in range(150)] + [("Q", "", None), ("R", "12", None)],
                                    "permit_number string, address string, x double")
    addrs = spark.createDataFrame([(make(), str(i % 7)) for i in range(120)] + [(None, "1"), ("", "1")], "fulladdress string, parcelid string")
    listed = spark.createDataFrame([(" P3\t", "", ""), ("P5", "", "")], "permit_number string, address string, geocode string")
    want = plain(located.collect(), listed.collect(), addrs.collect(), max_edits)
    assert want and sorted(map(tuple, suggest_overrides(located, listed, addrs, max_edits).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_and_writes_its_list(spark, data_root, folder):
    root, out = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="suggest-")
    got = stored.suggest_overrides(spark, root, out)
    listed = read_table(spark, root, "overrides")
    want = plain(locating.locate_with_overrides(spark, root).collect(), listed.collect(), read_table(spark, root, "addrs").collect(), 2)
    assert want and sorted(map(tuple, got.collect())) == want
    back = normalize_overrides(read_overrides(spark, f"{out}/suggested"))
    assert rows_of(back) == rows_of(got, ["permit_number", "address", "geocode"])
    assert "\t" in spark.read.text(f"{out}/suggested").first().value
