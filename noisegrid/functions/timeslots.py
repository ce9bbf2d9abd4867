"""Time expressions that do not depend on the Spark session's time zone.

Readings carry ``ts_utc`` as an instant (``timestamp``); rollups carry local wall
time as ``timestamp_ntz``.  Local time is a fixed offset from UTC (the network's
city keeps no daylight saving), so conversions are plain arithmetic on epoch
microseconds and stay inside whole-stage codegen.  Nothing here reads
``spark.sql.session.timeZone``.

Workbooks number the hours of a day as *slots* 1..24: slot ``h`` starts at local
``date + (h - 1)`` hours, so slot 24 is 23:00 of the same date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole hours from UTC, or a zone's name such as "Europe/Berlin".
Zone = int | str
LOCAL_UTC_OFFSET_HOURS = 9
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Slots 7..21 (local 06:00 to 20:59) are day, the rest night.
DAY_SLOTS = (7, 21)
# The same span as local clock hours.
DAY_HOURS = (6, 20)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Exact integer floor division of a long by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _wall_micros(wall: Column) -> Column:
    """A wall time (``timestamp_ntz``) as microseconds since 1970-01-01 00:00."""
    whole = F.unix_date(wall.cast("date")).cast("long") * 86_400 + F.hour(wall) * 3_600 + F.minute(wall) * 60
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), wall) * 1_000_000).cast("long")


def local_micros(ts_utc: Column | str, zone: Zone = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local wall time of an instant as microseconds since 1970-01-01 00:00 local."""
    micros = F.unix_micros(_col(ts_utc))
    if isinstance(zone, int):
        return micros + F.lit(zone * MICROS_PER_HOUR)
    utc = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))
    return _wall_micros(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def wall_to_utc(wall: Column, zone: str) -> Column:
    """Instant at which a zone's clocks show ``wall`` (``timestamp_ntz``).

    A time that occurs twice, as clocks go back, means the later instant. One that clocks skip
    as they go forward gives NULL.
    """
    utc = lambda t: F.convert_timezone(F.lit(zone), F.lit("UTC"), t)
    back = lambda t: F.convert_timezone(F.lit("UTC"), F.lit(zone), t)
    first = utc(wall)
    # The same wall time by the offset that holds a day later: valid only if it occurs twice.
    day_after = F.timestamp_add("DAY", F.lit(1), first)
    second = F.timestamp_add("MICROSECOND", _wall_micros(wall) - _wall_micros(back(day_after)), day_after)
    instant = F.when(back(second) == wall, F.greatest(first, second)).when(back(first) == wall, first)
    return F.timestamp_micros(_wall_micros(instant))


def local_date(ts_utc: Column | str, zone: Zone = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local calendar date of an instant."""
    days = floor_div(local_micros(ts_utc, zone), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_hour(ts_utc: Column | str, zone: Zone = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local clock hour 0..23 of an instant (00:00 UTC is hour 9 at UTC+9)."""
    hours = floor_div(local_micros(ts_utc, zone), MICROS_PER_HOUR)
    return F.pmod(hours, F.lit(24)).cast("int")


def local_hour_start(ts_utc: Column | str, zone: Zone = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Start of the local clock hour of an instant, as ``timestamp_ntz`` wall time."""
    midnight = local_date(ts_utc, zone).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", local_hour(ts_utc, zone), midnight)


def utc_date(ts_utc: Column | str) -> Column:
    days = floor_div(F.unix_micros(_col(ts_utc)), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def source_month(ts_utc: Column | str) -> Column:
    """First day of the UTC month of an instant; slots 1..9 of a local 1st fall in
    the month before."""
    return F.trunc(utc_date(ts_utc), "month")


def local_month(ts_utc: Column | str, zone: Zone = LOCAL_UTC_OFFSET_HOURS) -> Column:
    return F.trunc(local_date(ts_utc, zone), "month")


def slot_to_utc(date: Column | str, slot: Column | str,
                zone: Zone = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """UTC instant at which slot ``h`` of a local date starts; NULL if the zone's clocks skip that time."""
    if isinstance(zone, str):
        return wall_to_utc(slot_to_local_hour(date, slot), zone)
    seconds = (F.unix_date(_col(date)).cast("long") * F.lit(86_400)
               + (_col(slot).cast("long") - F.lit(1 + zone)) * F.lit(3_600))
    return F.timestamp_seconds(seconds)


def slot_to_local_hour(date: Column | str, slot: Column | str) -> Column:
    """Local wall-time start of slot ``h`` of a date, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", _col(slot) - F.lit(1), _col(date).cast("timestamp_ntz"))


def part_of_day_for_slot(slot: Column | str, day_slots: tuple[int, int] = DAY_SLOTS) -> Column:
    return F.when(_col(slot).between(*day_slots), "day").otherwise("night")


def part_of_day_for_hour(hour: Column | str, day_hours: tuple[int, int] = DAY_HOURS) -> Column:
    return F.when(_col(hour).between(*day_hours), "day").otherwise("night")
