"""Drop folders in the source file formats read back with fixed schemas."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pitwall.plans.drops import Drops
from pitwall.sources import catalog
from pitwall.sources.raw import MissingDropError, read_all_drops, read_drop


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


@pytest.fixture()
def raw_root(tmp_path):
    # Made-up rows in the layouts a drop delivers; values are invented for the test.
    d1, d2 = tmp_path / "2021-03-21", tmp_path / "2021-03-28"
    _write(d1 / "circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           '1,alpha,Autódromo Uno,"Town, North",Land,1.5,-2.5,-7,http://x\n'
           "2,beta,Beta Ring,Beta,Land,3.0,4.0,\\N,http://y\n")
    _write(d2 / "circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,alpha,Renamed,Town,Land,1.5,-2.5,-7,u\n")
    _write(d1 / "drivers.json",
           json.dumps({"driverId": 7, "driverRef": "ann", "number": 4, "code": "\\N",
                       "name": {"forename": "Ann", "surname": "van der Berg"}, "dob": "1990-02-03",
                       "nationality": "X", "url": "u"}) + "\n")
    _write(d1 / "results.json",
           json.dumps({"resultId": 1, "raceId": 5, "driverId": 7, "constructorId": 3, "number": 4, "grid": 0,
                       "position": 1, "positionText": 1, "positionOrder": 1, "points": 25, "laps": 50,
                       "time": "1:30:00.000", "milliseconds": 5400000, "fastestLap": 3, "rank": 0,
                       "fastestLapTime": "1:20.000", "fastestLapSpeed": "200.1", "statusId": 1}) + "\n"
           + json.dumps({"resultId": 2, "raceId": 5, "driverId": 8, "constructorId": 3, "number": "\\N",
                         "grid": 2, "position": "\\N", "positionText": "R", "positionOrder": 2, "points": 0,
                         "laps": 10, "time": "\\N", "milliseconds": "\\N", "fastestLap": "\\N", "rank": "\\N",
                         "fastestLapTime": "\\N", "fastestLapSpeed": "\\N", "statusId": 5}) + "\n")
    _write(d1 / "pit_stops.json", json.dumps([
        {"raceId": 5, "driverId": 7, "stop": 1, "lap": 10, "time": "14:10:00", "duration": 22.5, "milliseconds": 22500},
        {"raceId": 5, "driverId": 8, "stop": 1, "lap": 12, "time": "14:12:00", "duration": "1:02.345",
         "milliseconds": 62345}], indent=2))
    _write(d1 / "lap_times" / "part_1.csv", "5,7,1,1,1:30.000,90000\n5,7,2,1,1:29.500,89500\n")
    _write(d1 / "lap_times" / "part_2.csv", "5,8,1,2,1:31.000,91000")
    _write(d1 / "qualifying" / "q_1.json", json.dumps([
        {"qualifyId": 1, "raceId": 5, "driverId": 7, "constructorId": 3, "number": 4, "position": 1,
         "q1": "1:20.000", "q2": "1:19.000", "q3": "\\N"}], indent=1))
    _write(d1 / "qualifying" / "q_2.json", json.dumps([
        {"qualifyId": 2, "raceId": 5, "driverId": 8, "constructorId": 3, "number": 9, "position": 2,
         "q1": "", "q2": "\\N", "q3": "\\N"}], indent=1))
    return str(tmp_path)


def test_each_layout_reads_with_its_schema(spark, raw_root):
    circuits = {r.circuitId: r for r in read_drop(spark, raw_root, "circuits", "2021-03-21").collect()}
    assert circuits[1].location == "Town, North" and circuits[1].name == "Autódromo Uno"
    assert circuits[1].alt == -7 and circuits[2].alt is None
    drivers = read_drop(spark, raw_root, "drivers", "2021-03-21").collect()
    assert drivers[0].name.surname == "van der Berg" and drivers[0].dob == dt.date(1990, 2, 3)
    results = {r.resultId: r for r in read_drop(spark, raw_root, "results", "2021-03-21").collect()}
    assert results[1].positionText == "1" and results[1].points == 25.0
    assert results[2].position is None and results[2].time == "\\N" and results[2].file_date == "2021-03-21"
    stops = {r.driverId: r.duration for r in read_drop(spark, raw_root, "pit_stops", "2021-03-21").collect()}
    assert stops == {7: "22.5", 8: "1:02.345"}
    assert read_drop(spark, raw_root, "lap_times", "2021-03-21").count() == 3
    quali = {r.qualifyId: r.q1 for r in read_drop(spark, raw_root, "qualifying", "2021-03-21").collect()}
    assert quali[1] == "1:20.000" and quali[2] in ("", None)


def test_missing_drop_file_fails(spark, raw_root):
    with pytest.raises(MissingDropError):
        read_drop(spark, raw_root, "races", "2021-03-21")


def test_all_drops_in_one_scan_take_the_date_from_the_folder(spark, raw_root):
    rows = read_all_drops(spark, raw_root, "circuits").collect()
    assert sorted((r.circuitId, r.file_date) for r in rows) == [
        (1, "2021-03-21"), (1, "2021-03-28"), (2, "2021-03-21")]
    d = Drops.from_drop_folders(spark, raw_root, ["circuits"])
    assert [r.name for r in d.latest("circuits").collect()] == ["Renamed"]


def test_raw_sql_tables_register_only_delivered_datasets(spark, raw_root, tmp_path):
    catalog.create_database(spark, "raw_check", str(tmp_path / "db"))
    names = catalog.register_raw_tables(spark, "raw_check", raw_root, "2021-03-21",
                                        ["circuits", "races", "results", "pit_stops", "lap_times", "qualifying"])
    assert names == ["circuits", "results", "pit_stops", "lap_times", "qualifying"]
    counts = {n: spark.sql(f"SELECT count(*) FROM raw_check.{n}").first()[0] for n in names}
    assert counts == {"circuits": 2, "results": 2, "pit_stops": 2, "lap_times": 3, "qualifying": 2}
