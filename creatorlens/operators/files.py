"""Selecting crawl files from the raw drop.

The drop is append-only: a re-delivered file repeats its row exactly, so a
file is identified by ``source_file``.  Late files carry the day folder
(``dt``) they belong to, so everything here keys on ``dt``, never on arrival.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DayLike = _dt.date | str


def _as_date(day: DayLike) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def scope(df: DataFrame, platform: str | None = None,
          days: DayLike | Iterable[DayLike] | None = None) -> DataFrame:
    """Restrict a drop table to a platform and one or more day folders.

    Written as plain column predicates so they reach the parquet scan as
    pushed filters (and partition filters on a landed table).
    """
    if platform is not None:
        df = df.filter(F.col("platform") == F.lit(platform))
    if days is not None:
        if isinstance(days, (_dt.date, str)):
            df = df.filter(F.col("dt") == F.lit(_as_date(days)))
        else:
            wanted = sorted({_as_date(d) for d in days})
            df = df.filter(F.col("dt").isin(wanted))
    return df


def content_files(raw_content: DataFrame, platform: str | None = None,
                  days: DayLike | Iterable[DayLike] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Day files: raw content rows of the chosen days, once per source_file.

    Copies of a file are identical rows, so a ``distinct`` over the needed
    columns (``source_file`` among them) removes exactly the re-deliveries.
    It plans as a hash aggregate keyed by the whole projected row: spread
    evenly even when one account holds a large share of the files, with
    copies in the same input split combined before the shuffle.
    """
    df = scope(raw_content, platform, days)
    if columns is not None:
        keep = list(dict.fromkeys(["source_file", "platform", "dt", *columns]))
        df = df.select(*keep)
    return df.distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    Implemented as ``max`` over a struct whose leading fields are the order
    columns: one hash aggregate with partial aggregation, so a hot key is
    combined before the shuffle instead of sorted in one task.
    """
    fields = list(dict.fromkeys([*order, *values]))
    pick = F.max(F.struct(*[F.col(c) for c in fields])).alias("_pick")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in fields])


def latest_account_files(raw_account: DataFrame, platform: str | None = None,
                         days: DayLike | Iterable[DayLike] | None = None,
                         values: tuple[str, ...] = ("category_name", "followers_count"),
                         with_null_nicknames: bool = True) -> DataFrame:
    """Counted account files: per (platform, dt, nickname) only the latest file.

    Latest means greatest ``crawled_at`` text, then greatest ``source_file``.
    Files without a nickname each count alone (or are left out with
    ``with_null_nicknames=False``, which also keys the result by exactly
    (platform, dt, account_nickname), so a join on those columns needs no
    further shuffle).  Copies of a file are identical, so taking the maximum
    also removes re-deliveries.
    """
    df = scope(raw_account, platform, days)
    if not with_null_nicknames:
        df = df.filter(F.col("account_nickname").isNotNull())
        return latest_per_key(df, ["platform", "dt", "account_nickname"],
                              ["crawled_at", "source_file"], list(values))
    lone = F.when(F.col("account_nickname").isNull(), F.col("source_file"))
    df = df.withColumn("_lone", lone)
    out = latest_per_key(df, ["platform", "dt", "account_nickname", "_lone"],
                         ["crawled_at", "source_file"], list(values))
    return out.drop("_lone")


def prev_day(col: Column) -> Column:
    """The day before a date column."""
    return F.date_sub(col, 1)


def prev_month_end(col: Column) -> Column:
    """Last day of the month before a date column."""
    return F.last_day(F.add_months(col, -1))
