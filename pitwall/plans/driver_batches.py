"""Driver batches chosen by birth year and merged into one audited table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import in_ranges
from pitwall.operators.merge import fold_batches


@dataclass(frozen=True)
class Batch:
    """Drivers born in any of some inclusive ranges of years, their names as written or in capitals."""

    birth_years: Sequence[tuple[int | None, int | None]]
    capitals: bool = False


#: Two generations that overlap, then the drivers outside the second one.
GENERATIONS = (
    Batch([(None, 1979)]),
    Batch([(1970, 1989)], capitals=True),
    Batch([(None, 1969), (1990, None)], capitals=True),
)


def merge_batches(drivers: DataFrame, batches: Sequence[Batch] = GENERATIONS) -> DataFrame:
    """Merge the batches in order into an empty table, on the driver's id.

    ``drivers`` has ``driverId``, ``dob`` and the ``name`` struct.  A driver
    without a birth date is in no batch.  Capitals follow Unicode; null parts
    of a name stay null.
    """
    year = F.year("dob")
    member = F.array(*[F.when(in_ranges(year, b.birth_years), F.lit(n)) for n, b in enumerate(batches, 1)])
    capitals = F.col("batch").isin([n for n, b in enumerate(batches, 1) if b.capitals])

    def spelt(part: str):
        return F.when(capitals, F.upper(F.col("name")[part])).otherwise(F.col("name")[part]).alias(part)

    rows = drivers.select("driverId", "dob", "name", F.explode(F.array_compact(member)).alias("batch"))
    rows = rows.select(F.col("driverId").alias("driver_id"), "dob", spelt("forename"), spelt("surname"), "batch")
    return fold_batches(rows, ["driver_id"], ["dob", "forename", "surname"])


#: The default batches' table, one batch after the other.
MERGED_GENERATIONS_SQL = """
WITH latest AS (
    SELECT driverId AS driver_id, dob, year(dob) AS born, name.forename AS f, name.surname AS s
    FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers) AND dob IS NOT NULL
), marked AS (
    SELECT *, born <= 1979 AS one, born BETWEEN 1970 AND 1989 AS two, born <= 1969 OR born >= 1990 AS three FROM latest
)
SELECT driver_id, dob,
    CASE WHEN two OR three THEN replace(upper(f), 'ß', 'SS') ELSE f END AS forename,
    CASE WHEN two OR three THEN replace(upper(s), 'ß', 'SS') ELSE s END AS surname,
    CAST(CASE WHEN one THEN 1 WHEN two THEN 2 ELSE 3 END AS INTEGER) AS created_by,
    CAST(CASE WHEN one AND three THEN 3 WHEN one AND two THEN 2 END AS INTEGER) AS updated_by
FROM marked
"""
