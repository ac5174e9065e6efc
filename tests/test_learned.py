"""Learned estimates are judged on rows they were not fitted on."""

from __future__ import annotations

from permitflow.operators import learn
from permitflow.plans import learned
from permitflow.sources.tables import read_table


def test_missing_dwellings_all_get_a_number(spark, sf01):
    rows = learned.predict_missing_dwellings(spark, sf01).collect()
    assert rows and all(r.predicted_dwellings is not None for r in rows)
    assert {r.predicted_dwellings for r in rows if r.predicted_class == "single"} <= {1}
    assert all(r.predicted_dwellings >= 3 for r in rows if r.predicted_class == "multi")
    assert rows[0].holdout_accuracy > 0.8
    assert rows[0].holdout_count_error < rows[0].holdout_median_error


def test_outbuildings_are_no_dwellings(spark, sf01):
    rows = learned.classify_county_descriptions(spark, sf01).collect()
    said = {r.description.lower(): r.predicted_class for r in rows}
    for text, found in said.items():
        if any(word in text for word in ("garage", "deck", "shed", "barn")):
            assert found == "none", text
        if any(word in text for word in ("manufactured home", "townhome", "cabin")):
            assert found == "single", text
    assert rows[0].holdout_accuracy > rows[0].holdout_majority


def test_equal_lines_are_fitted_once(spark, sf01):
    lines = read_table(spark, sf01, "city_permits")
    once, twice = (learn.weighted_lines(learn.city_training_lines(rows)) for rows in (lines, lines.unionAll(lines)))
    key = lambda r: tuple(map(str, r[:-1]))
    weights = {key(r): r.weight for r in once.collect()}
    assert {key(r): r.weight for r in twice.collect()} == {k: 2 * n for k, n in weights.items()}
    assert len(weights) < sum(weights.values())
