"""Repeated panels, on made-up rows."""

import pytest

from choicelab.operators import quality
from tests.helpers import response_rows


@pytest.mark.parametrize("places", [1, 5, quality.MARKED_PLACES])
def test_one_row_per_panel_whatever_shares_a_place(spark, monkeypatch, places):
    monkeypatch.setattr(quality, "MARKED_PLACES", places)
    rows = [{"ResponseID": f"r{i}", "LeftHand": side, "Saved": "1"} for i in range(40) for side in ("1", "0", None)]
    copies = [{**r, "LeftHand": r["LeftHand"] and f" {r['LeftHand']}.0"} for r in rows[::4]] + rows[:5]
    responses = response_rows(spark, rows + copies + [{"ResponseID": None, "LeftHand": "x"}] * 3)
    got = quality.dedupe_panels(responses)
    assert got.schema == responses.schema
    side = {"1": 1.0, "0": 0.0, " 1.0": 1.0, " 0.0": 0.0}
    found = [(r.ResponseID, side.get(r.LeftHand)) for r in got.collect()]
    assert len(found) == len(set(found)) == 121
    assert set(found) == {(r["ResponseID"], side.get(r["LeftHand"])) for r in rows} | {(None, None)}


def test_rows_are_marked_only_if_their_keys_repeat(spark):
    rows = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 2), ("a", None, 3), ("b", 0.0, 4), ("b", -0.0, 5), (None, None, 6)], "name string, side double, row int")
    got = quality.mark_repeats(rows, ["name", "side"])
    assert got.columns == ["name", "side", "row", "_marked"]
    assert {r.row for r in got.where("_marked").collect()} == {1, 2, 4, 5}
