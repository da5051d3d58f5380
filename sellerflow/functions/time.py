"""Local-day windows and snapshot-date resolution.

All stored timestamps are UTC and the session clock must be UTC
(``sellerflow.session.configure``).  A local day runs from local midnight to
the next local midnight, so days with a clock change last 23 or 25 hours; the
end is computed from the next date, never by adding 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def local_midnight_utc(day: Column, zone: Column) -> Column:
    """UTC instant of local midnight starting ``day`` in ``zone``."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)


def day_window(day: Column, zone: Column) -> tuple[Column, Column]:
    """(start, end) UTC bounds of the local ``day`` in ``zone``; end excluded."""
    return local_midnight_utc(day, zone), local_midnight_utc(F.date_add(day, 1), zone)


def iso_z(ts: Column) -> Column:
    """A UTC timestamp as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return F.date_format(ts, ISO_Z)


def hours_between(start: Column, end: Column) -> Column:
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("int")


def resolve_date(requested: Column, now_utc: Column, zone: Column) -> tuple[Column, Column]:
    """(snapshot_date, given): the requested ``YYYY-MM-DD`` when valid, else
    yesterday in ``zone`` as of ``now_utc``."""
    valid = requested.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(requested, "yyyy-MM-dd").isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    yesterday = F.date_sub(F.to_date(F.from_utc_timestamp(now_utc, zone)), 1)
    return F.when(valid, F.try_to_date(requested, "yyyy-MM-dd")).otherwise(yesterday), valid
