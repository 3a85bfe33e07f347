"""Day keys: partition columns, storage paths and snapshot file names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_day_keys(df: DataFrame, date_col: str = "run_day") -> DataFrame:
    """Add integer partition keys, a `YYYY/MM/DD` path and the snapshot file name."""
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).cast("int").alias("partition_year"),
        F.month(d).cast("int").alias("partition_month"),
        F.dayofmonth(d).cast("int").alias("partition_day"),
        F.date_format(d, "yyyy/MM/dd").alias("day_path"),
        F.concat(F.lit("cards_"), F.date_format(d, "yyyy-MM-dd"), F.lit(".json")).alias("file_name"),
    )


def as_date(day) -> _dt.date:
    """Accept a date, a datetime or an ISO `YYYY-MM-DD` string."""
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def day_partition_spec(day) -> dict[str, int]:
    d = as_date(day)
    return {"partition_year": d.year, "partition_month": d.month, "partition_day": d.day}


def day_dir(root: str, day) -> str:
    """`root/partition_year=Y/partition_month=M/partition_day=D` for one day."""
    spec = day_partition_spec(day)
    return root.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in spec.items())


def day_filter(day) -> Column:
    """Predicate on the partition columns that selects exactly one day."""
    spec = day_partition_spec(day)
    cond = None
    for k, v in spec.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return cond


def partition_date() -> Column:
    """The date encoded by the three partition columns."""
    return F.make_date("partition_year", "partition_month", "partition_day")


_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_midnight_micros(day: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(day).cast("long") * F.lit(_DAY_MICROS)


def at_least_a_day_late(ts: Column, day: Column) -> Column:
    """True when `ts` is at or after 00:00 UTC of the day after `day`."""
    return F.unix_micros(ts) >= utc_midnight_micros(day) + F.lit(_DAY_MICROS)


def whole_hours_after(ts: Column, day: Column) -> Column:
    """Whole hours from 00:00 UTC of `day` to `ts`, rounded down."""
    return F.floor((F.unix_micros(ts) - utc_midnight_micros(day)) / F.lit(_HOUR_MICROS)).cast("int")
