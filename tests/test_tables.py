"""Stored-table writes touch only the partitions they must."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators import tables
from pitwall.plans import ingest
from pitwall.sources.datasets import RACE_BLOCKS, dataset


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(root, n)] = os.path.getmtime(os.path.join(root, n))
    return out


def _table(spark, path):
    rows = [(k, k % 3, float(k)) for k in range(30)]
    df = spark.createDataFrame(rows, "k BIGINT, block BIGINT, v DOUBLE")
    tables.overwrite(df, path, "block")


def test_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    _table(spark, path)
    before = _files(path)
    src = spark.createDataFrame([(3, 0, -1.0), (300, 0, 5.0)], "k BIGINT, block BIGINT, v DOUBLE")
    tables.upsert_partitioned(spark, path, src, ["k"], "block")
    after = _files(path)
    untouched = [f for f in before if "block=1" in f or "block=2" in f]
    assert untouched and all(f in after and after[f] == before[f] for f in untouched)
    got = {r.k: r.v for r in spark.read.parquet(path).collect()}
    assert len(got) == 31 and got[3] == -1.0 and got[300] == 5.0 and got[4] == 4.0


def test_upsert_twice_equals_once(spark, tmp_path):
    path = str(tmp_path / "t")
    _table(spark, path)
    src = spark.createDataFrame([(5, 2, 9.0), (99, 0, 1.0)], "k BIGINT, block BIGINT, v DOUBLE")
    tables.upsert_partitioned(spark, path, src, ["k"], "block")
    once = sorted(spark.read.parquet(path).collect())
    tables.upsert_partitioned(spark, path, src, ["k"], "block")
    assert sorted(spark.read.parquet(path).collect()) == once


def test_delete_clears_emptied_partition_and_keeps_nulls(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [(1, 0, 5), (2, 0, 20), (3, 1, 30), (4, 1, 40), (5, 2, None)]
    tables.overwrite(spark.createDataFrame(rows, "k BIGINT, block BIGINT, pos INT"), path, "block")
    gone = tables.delete_partitioned(spark, path, F.col("pos") > 10, "block")
    assert gone == 3
    assert not any("block=1" in f for f in _files(path))
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 5]
    assert tables.delete_partitioned(spark, path, F.col("pos") > 10, "block") == 0


def test_update_rewrites_only_partitions_that_change(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [(1, 0, 1, 0.0), (2, 1, 15, 3.0), (3, 2, None, 2.0)]
    tables.overwrite(spark.createDataFrame(rows, "k BIGINT, block BIGINT, pos INT, pts FLOAT"), path, "block")
    before = _files(path)
    pos = F.col("pos")
    n = tables.update_partitioned(spark, path, pos <= 10, {"pts": (11 - pos).cast("float")}, "block")
    assert n == 1
    after = _files(path)
    assert all(after.get(f) == t for f, t in before.items() if "block=0" not in f)
    got = {r.k: r.pts for r in spark.read.parquet(path).collect()}
    assert got == {1: 10.0, 2: 3.0, 3: 2.0}
    assert tables.update_partitioned(spark, path, pos <= 10, {"pts": (11 - pos).cast("float")}, "block") == 0


def test_create_new_fails_when_table_exists(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "k BIGINT")
    tables.create_new(df, path)
    try:
        tables.create_new(df, path)
        raised = False
    except Exception:
        raised = True
    assert raised and spark.read.parquet(path).count() == 1


def test_fact_tables_keep_few_folders_however_many_races(spark):
    blocks = spark.range(0, 3_000_000, 50).select(ingest.race_block(F.col("id")).alias("block")).distinct()
    assert blocks.count() == RACE_BLOCKS


def test_upsert_of_rows_already_stored_leaves_files_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    _table(spark, path)
    before = _files(path)
    same = spark.createDataFrame([(3, 0, 3.0), (4, 1, 4.0)], "k BIGINT, block BIGINT, v DOUBLE")
    assert tables.upsert_partitioned(spark, path, same, ["k"], "block", clocks=["v"]) == 2
    assert _files(path) == before
    new = spark.createDataFrame([(3, 0, 3.0), (None, 1, 4.0)], "k BIGINT, block BIGINT, v DOUBLE")
    tables.upsert_partitioned(spark, path, new, ["k"], "block", clocks=["v"])
    after = _files(path)
    # A row without a key matches none, so it is new.
    assert {f for f in before if f not in after} == {f for f in before if "block=1" in f}
    assert spark.read.parquet(path).count() == 31


def test_backfilled_facts_are_written_in_the_order_they_were_deduplicated(spark, tmp_path):
    schema = StructType.fromDDL(dataset("lap_times").landed_schema)
    laps = [(race, driver, 1, 1, None, 90_000 + n, f"2024-01-0{n}") for n in (1, 2) for driver in (5, 3) for race in range(40, 0, -1)]
    raw = spark.createDataFrame(laps, schema).repartition(4)
    path = str(tmp_path / "laps")
    ingest.store_backfill("lap_times", raw, path)
    stored = spark.read.parquet(path)
    assert {(r.race_id, r.driver_id, r.milliseconds) for r in stored.collect()} == {(r, d, 90_002) for r in range(1, 41) for d in (3, 5)}
    assert stored.count() == 80
    for file in _files(path):
        keys = [(r.race_id, r.driver_id) for r in spark.read.parquet(file).collect()]
        assert keys == sorted(keys)
