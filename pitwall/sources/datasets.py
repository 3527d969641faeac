"""The eight racing datasets, each described once as data.

A dataset spec says how a drop delivers the data (file layout and fixed raw
schema), how the processed table renames and drops columns, which columns form
its merge key and how the stored table is partitioned.  One loader serves all
eight datasets by reading these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

DIMENSION = "dimension"
FACT = "fact"

# File layouts a drop can use.
CSV_HEADER = "csv_header"  # one quoted CSV file with a header line
CSV_FOLDER = "csv_folder"  # a folder of headerless CSV parts
JSON_LINES = "json_lines"  # one JSON object per line
JSON_ARRAY = "json_array"  # one pretty-printed JSON array
JSON_ARRAY_FOLDER = "json_array_folder"  # a folder of JSON array files

# Stored fact tables are partitioned by a block of race ids rather than by the
# race itself.  Block numbers wrap around, so a table has no more than
# ``RACE_BLOCKS`` folders to list and write, however many races it holds.
RACE_BLOCK = "race_block"
DEFAULT_RACE_BLOCK_SIZE = 100
RACE_BLOCKS = 256


@dataclass(frozen=True)
class Dataset:
    name: str
    kind: str
    layout: str
    location: str  # file or folder name inside a drop folder
    raw_schema: str  # DDL of the delivered columns, in file order
    renames: dict[str, str]
    dropped: tuple[str, ...] = ()
    merge_keys: tuple[str, ...] = ()  # processed column names
    partition: str | None = None
    derived: tuple[str, ...] = field(default=())  # processed columns built from several raw ones

    @property
    def raw_columns(self) -> list[str]:
        return [part.strip().split(" ", 1)[0] for part in _split_ddl(self.raw_schema)]

    @property
    def raw_merge_keys(self) -> list[str]:
        back = {v: k for k, v in self.renames.items()}
        return [back.get(k, k) for k in self.merge_keys]

    @property
    def landed_schema(self) -> str:
        """Raw schema plus the drop date, as rows sit in a landing table."""
        return self.raw_schema + ", file_date STRING"


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts


CIRCUITS = Dataset(
    name="circuits",
    kind=DIMENSION,
    layout=CSV_HEADER,
    location="circuits.csv",
    raw_schema=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    renames={
        "circuitId": "circuit_id",
        "circuitRef": "circuit_ref",
        "lat": "latitude",
        "lng": "longitude",
        "alt": "altitude",
    },
    dropped=("url",),
    merge_keys=("circuit_id",),
)

RACES = Dataset(
    name="races",
    kind=DIMENSION,
    layout=CSV_HEADER,
    location="races.csv",
    raw_schema=(
        "raceId BIGINT, year INT, round INT, circuitId STRING, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    dropped=("date", "time", "url"),
    merge_keys=("race_id",),
    partition="race_year",
    derived=("race_timestamp",),
)

CONSTRUCTORS = Dataset(
    name="constructors",
    kind=DIMENSION,
    layout=JSON_LINES,
    location="constructors.json",
    raw_schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    dropped=("url",),
    merge_keys=("constructor_id",),
)

DRIVERS = Dataset(
    name="drivers",
    kind=DIMENSION,
    layout=JSON_LINES,
    location="drivers.json",
    raw_schema=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
    merge_keys=("driver_id",),
    derived=("name",),
)

RESULTS = Dataset(
    name="results",
    kind=FACT,
    layout=JSON_LINES,
    location="results.json",
    raw_schema=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId INT"
    ),
    renames={
        "resultId": "result_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
        "positionText": "position_text",
        "positionOrder": "position_order",
        "fastestLap": "fastest_lap",
        "fastestLapTime": "fastest_lap_time",
        "fastestLapSpeed": "fastest_lap_speed",
    },
    dropped=("statusId",),
    merge_keys=("result_id", "race_id"),
    partition=RACE_BLOCK,
)

PIT_STOPS = Dataset(
    name="pit_stops",
    kind=FACT,
    layout=JSON_ARRAY,
    location="pit_stops.json",
    raw_schema=(
        "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    merge_keys=("race_id", "driver_id", "stop"),
    partition=RACE_BLOCK,
)

LAP_TIMES = Dataset(
    name="lap_times",
    kind=FACT,
    layout=CSV_FOLDER,
    location="lap_times",
    raw_schema=(
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
    ),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    merge_keys=("race_id", "driver_id", "lap"),
    partition=RACE_BLOCK,
)

QUALIFYING = Dataset(
    name="qualifying",
    kind=FACT,
    layout=JSON_ARRAY_FOLDER,
    location="qualifying",
    raw_schema=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    renames={
        "qualifyId": "qualify_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
    },
    merge_keys=("qualify_id", "race_id"),
    partition=RACE_BLOCK,
)

DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


def dataset(name: str) -> Dataset:
    try:
        return DATASETS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; known: {sorted(DATASETS)}") from None
