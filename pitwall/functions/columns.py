"""Column expressions shared by the jobs.

Everything here builds a Spark ``Column`` from built-in functions, so it runs
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def race_timestamp(date: str | Column, time: str | Column) -> Column:
    """Race start as an instant: ``date`` plus ``time`` (HH:mm:ss) read as UTC wall-clock time.

    A null date, the marker ``\\N`` or any time that does not parse (``TBC``,
    ``25:00:00``) gives null instead of failing the job.
    """
    text = F.concat(_col(date).cast("string"), F.lit(" "), _col(time), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def int_id(text: str | Column) -> Column:
    """An id delivered as text: surrounding white space removed, then read as an integer.

    Text that is not a whole number, such as ``\\N``, gives null.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return trimmed.try_cast("bigint")


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """``forename surname``; null when either part is null (unlike ``concat_ws``)."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def word(text: str | Column, index: int) -> Column:
    """The zero-based ``index``-th piece of ``text`` split at single spaces; null if missing."""
    return F.get(F.split(_col(text), " "), index)


def clock_ms(text: str | Column, minutes_required: bool = False) -> Column:
    """Duration text ``m:ss.SSS`` (or ``ss.SSS`` unless ``minutes_required``) as milliseconds.

    ``1:02.345`` is 62345 and ``23.456`` is 23456.  The marker ``\\N``, empty
    or otherwise unreadable text gives null.
    """
    pattern = r"^(\d+):([0-5]?\d\.\d{1,3})$" if minutes_required else r"^(?:(\d+):)?(\d+\.\d{1,3})$"
    c = _col(text)
    ok = c.rlike(pattern)
    minutes = F.coalesce(F.nullif(F.regexp_extract(c, pattern, 1), F.lit("")), F.lit("0"))
    seconds = F.regexp_extract(c, pattern, 2)
    millis = minutes.cast("bigint") * 60000 + (seconds.cast("decimal(20,3)") * 1000).cast("bigint")
    return F.when(ok, millis)


def stop_ms(milliseconds: str | Column, duration: str | Column) -> Column:
    """A pit stop's length: ``milliseconds`` when present, else the duration text read as a clock."""
    return F.coalesce(_col(milliseconds).cast("bigint"), clock_ms(duration))


def position_score(position: str | Column, base: int = 11) -> Column:
    """Era-neutral score of a finishing position: ``base - position``."""
    return F.lit(base) - _col(position)


def in_ranges(value: str | Column, ranges: Iterable[tuple[int | None, int | None]]) -> Column:
    """True where ``value`` lies in any of the inclusive ranges; an end that is None is open.

    A null value is in no range.
    """
    found = F.lit(False)
    for low, high in ranges:
        above = _col(value) >= low if low is not None else _col(value).isNotNull()
        found = found | (above if high is None else above & (_col(value) <= high))
    return F.coalesce(found, F.lit(False))
