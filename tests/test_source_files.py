"""Whole drop folders in the source formats: what is stored, and its control totals."""

from __future__ import annotations

import csv
import json

import pytest

from pitwall import jobs
from pitwall.plans import ingest
from pitwall.plans.lake import Lake

#: Made-up names with everything that a file format could lose.
ODD_NAMES = ['Town, "North"', "  outer spaces ", "\\N", "Zürich Ünal é", 'ends in "quotes"', "back\\slash", "", None]


@pytest.fixture()
def drops(tmp_path):
    root = tmp_path / "raw" / "2020-01-01"  # the folder above the drops looks like one
    for day, shift in (("2021-03-21", 0), ("2021-03-28", 1)):
        (root / day).mkdir(parents=True)
        with open(root / day / "circuits.csv", "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f)
            out.writerow(["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"])
            out.writerows([k, "r", "x" if shift == 0 else name, "l", "c", 1.5, -2, "\\N", "u"] for k, name in enumerate(ODD_NAMES))
        laps = root / day / "lap_times"
        laps.mkdir()
        (laps / "a.csv").write_text(("" if shift else "5,7,1,1,1:30.000,90000\n") + f"5,7,2,1,1:29.500,{89500 + shift}\n")
        (laps / "b.csv").write_text("5,8,1,2,\\N,\\N\n")
    # Only one drop has teams, none has other datasets.
    teams = [{"constructorId": k, "constructorRef": "t", "name": name, "nationality": None} for k, name in enumerate(ODD_NAMES)]
    (root / "2021-03-21" / "constructors.json").write_text("\n".join(map(json.dumps, teams)), encoding="utf-8")
    return str(root)


def test_files_are_loaded_and_totalled(spark, drops, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    totals = {(r.table_name, r.column_name): (r.filled, r.text_length, r.total) for r in jobs.load_source_files(spark, drops, lake=lake).collect()}
    assert {t for t, _ in totals} == {"circuits", "lap_times", "constructors"}
    assert {c for t, c in totals if t == "lap_times"} == {"race_id", "driver_id", "lap", "position", "time", "milliseconds"}
    names = [n for n in ODD_NAMES if n]
    assert totals["constructors", "name"] == (len(names), sum(map(len, names)), None)
    assert totals["constructors", "nationality"] == (0, 0, None)
    assert totals["circuits", "longitude"] == (8, None, -16.0)
    assert totals["circuits", "altitude"] == (0, None, 0.0)
    # Laps 1 and 2 of driver 7 and lap 1 of driver 8; the later drop's time of lap 2 stays.
    assert totals["lap_times", "milliseconds"] == (2, None, 90000.0 + 89501.0)
    assert totals["lap_times", "time"] == (3, len("1:30.0001:29.500\\N"), None)

    circuits = {r.circuit_id: r.name for r in ingest.read_processed(spark, lake, "circuits").collect()}
    # CSV cannot tell a missing value from an empty one.
    assert [circuits[k] or "" for k in range(8)] == [n or "" for n in ODD_NAMES]
    teams = {r.constructor_id: r.name for r in ingest.read_processed(spark, lake, "constructors").collect()}
    assert [teams[k] for k in range(8)] == ODD_NAMES


def test_folder_without_drops_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.load_source_files(spark, str(tmp_path))


def test_later_drop_is_upserted_into_the_stored_table(spark, drops, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    first = jobs.ingest_lap_times(spark, drops, "2021-03-21", lake=lake, source_files=True)
    assert sorted((r.driver_id, r.lap, r.milliseconds) for r in first.collect()) == [(7, 1, 90000), (7, 2, 89500), (8, 1, None)]
    second = jobs.ingest_lap_times(spark, drops, "2021-03-28", lake=lake, source_files=True)
    assert sorted((r.driver_id, r.lap, r.milliseconds) for r in second.collect()) == [(7, 1, 90000), (7, 2, 89501), (8, 1, None)]
