"""Daily account and per-content-type insights.

Every job is written once over all (platform, day) pairs of the drop: the
history (backfill) is the same plan without a day filter, and a single
day is the plan with the day predicates pushed into the scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.scores import like_score, like_score_capped
from creatorlens.operators.files import (
    _as_date,
    content_files,
    latest_account_files,
)
from creatorlens.operators.resolve import one_account_filter, platform_type, resolved_accounts

ACCOUNT_INSIGHT_COLUMNS = [
    "platform", "snapshot_date", "account_nickname", "platform_account_id", "total_views",
    "total_likes", "total_comments", "total_contents", "total_followers", "like_score",
]

TYPE_INSIGHT_COLUMNS = [
    "platform", "snapshot_date", "platform_account_id", "content_type", "total_views",
    "total_likes", "total_contents", "today_views", "today_likes", "today_contents",
    "month_views", "month_likes", "month_contents", "raw_today_views", "raw_month_views",
]


def _account_totals(files: DataFrame) -> DataFrame:
    return (
        files.filter(F.col("account_nickname").isNotNull())
        .groupBy("platform", "dt", "account_nickname")
        .agg(F.sum(F.coalesce("views_count", F.lit(0))).alias("total_views"),
             F.sum(F.coalesce("likes_count", F.lit(0))).alias("total_likes"),
             F.sum(F.coalesce("comments_count", F.lit(0))).alias("total_comments"),
             F.count(F.lit(1)).alias("total_contents"))
    )


def _resolve(df: DataFrame, platform_account: DataFrame, keep_unresolved: bool = False) -> DataFrame:
    acc = resolved_accounts(platform_account).select(
        F.col("platform_type_id").alias("_ptype"), F.col("account_nickname").alias("_nick"),
        "platform_account_id")
    cond = ((platform_type(F.col("platform")) == F.col("_ptype"))
            & (F.col("account_nickname") == F.col("_nick")))
    return df.join(acc, cond, "left" if keep_unresolved else "inner").drop("_ptype", "_nick")


def account_insight(raw_content: DataFrame, raw_account: DataFrame,
                    platform_account: DataFrame, platform: str | None = None,
                    day: _dt.date | str | None = None,
                    platform_account_id: int | None = None,
                    keep_unresolved: bool = False) -> DataFrame:
    """Daily per-account totals with the engagement score.

    One row per (platform, day, nickname) whose nickname has day files, has an
    account file that day and resolves to exactly one stored account.  Sums
    treat null counts as 0; total_contents counts files (a same-day recrawl
    counts twice); followers come from the nickname's latest account file.
    ``platform`` / ``day`` restrict the run (None = every platform / day).
    ``platform_account_id`` restricts it to that account's nickname.
    ``keep_unresolved`` also returns nicknames that do not resolve, with a
    null platform_account_id, for the quarantine output.
    """
    if platform_account_id is not None:
        one = one_account_filter(platform_account, platform_account_id)
        raw_content, raw_account = raw_content.filter(one), raw_account.filter(one)
    files = content_files(raw_content, platform, day,
                          ["account_nickname", "views_count", "likes_count", "comments_count"])
    accounts = latest_account_files(raw_account, platform, day, ("followers_count",),
                                    with_null_nicknames=False)
    totals = _account_totals(files)
    followers = (accounts.filter(F.col("account_nickname").isNotNull())
                 .select("platform", "dt", "account_nickname",
                         F.col("followers_count").alias("total_followers")))
    rows = _resolve(totals.join(followers, ["platform", "dt", "account_nickname"], "inner"),
                    platform_account, keep_unresolved)
    if platform_account_id is not None:
        rows = rows.filter(F.col("platform_account_id") == platform_account_id)
    rows = rows.withColumn("like_score", like_score(F.col("total_likes"), F.col("total_comments"),
                                                    F.col("total_views")))
    return rows.select(F.col("platform"), F.col("dt").alias("snapshot_date"),
                       *ACCOUNT_INSIGHT_COLUMNS[2:])


def account_score_capped(raw_content: DataFrame, raw_account: DataFrame,
                         platform_account: DataFrame, platform: str, day) -> DataFrame:
    """The alternative score (factor 100, cap 95) on the daily account totals."""
    rows = account_insight(raw_content, raw_account, platform_account, platform, day)
    return rows.select("platform_account_id", "total_views", "total_likes", "total_comments",
                       like_score_capped(F.col("total_likes"), F.col("total_comments"),
                                         F.col("total_views")).alias("like_score_capped"))


def type_totals(raw_content: DataFrame, platform: str | None = None, days=None) -> DataFrame:
    """T(X): per (platform, day, nickname, content_type) summed views/likes and file count."""
    files = content_files(raw_content, platform, days,
                          ["account_nickname", "content_type", "views_count", "likes_count"])
    return (
        files.filter(F.col("account_nickname").isNotNull() & F.col("content_type").isNotNull())
        .groupBy("platform", "dt", "account_nickname", "content_type")
        .agg(F.sum(F.coalesce("views_count", F.lit(0))).alias("total_views"),
             F.sum(F.coalesce("likes_count", F.lit(0))).alias("total_likes"),
             F.count(F.lit(1)).alias("total_contents"))
    )


def with_earlier_totals(totals: DataFrame) -> DataFrame:
    """``totals`` with those of the day before (``y_``) and of the last day of the month before (``m_``).

    Every day's totals are sent on to the days that compare with them and meet there in
    one aggregate, so the drop is read once and nothing is joined with itself.
    """
    tomorrow = F.date_add("dt", 1)
    next_month = F.when(F.day(tomorrow) == 1, F.sequence(tomorrow, F.last_day(tomorrow)))

    def to(day, use: str):
        return F.struct(day.alias("day"), F.lit(use).alias("use"))

    uses = F.concat(F.array(to(F.col("dt"), "total"), to(tomorrow, "y")),
                    F.coalesce(F.transform(next_month, lambda day: to(day, "m")), F.array().cast("array<struct<day:date,use:string>>")))
    names = ("views", "likes", "contents")
    sent = totals.withColumn("to", F.explode(uses)).groupBy("platform", "account_nickname", "content_type", F.col("to.day").alias("dt"))
    return sent.agg(*[F.max(F.when(F.col("to.use") == use, F.col(f"total_{x}"))).alias(f"{use}_{x}")
                      for use in ("total", "y", "m") for x in names]).filter("total_contents is not null")


def type_insight(raw_content: DataFrame, platform_account: DataFrame,
                 platform: str | None = None, day: _dt.date | str | None = None,
                 platform_account_id: int | None = None,
                 keep_unresolved: bool = False) -> DataFrame:
    """Per-account, per-content-type totals with increments.

    today_x compares with the same group's totals of the day before and
    month_x with those of the last day of the previous month (a group absent
    there counts 0); both are clamped at 0, and raw_today_views /
    raw_month_views keep the unclamped differences.  The earlier totals are
    computed from the raw files of those days, so every day is independent.
    """
    if platform_account_id is not None:
        raw_content = raw_content.filter(one_account_filter(platform_account, platform_account_id))
    days = None
    if day is not None:
        d = _as_date(day)
        days = [d, d - _dt.timedelta(days=1), d.replace(day=1) - _dt.timedelta(days=1)]
    cur = with_earlier_totals(type_totals(raw_content, platform, days))
    if day is not None:
        cur = cur.filter(F.col("dt") == F.lit(d))
    cur = _resolve(cur, platform_account, keep_unresolved)
    if platform_account_id is not None:
        cur = cur.filter(F.col("platform_account_id") == platform_account_id)
    out = [F.col("platform"), F.col("dt").alias("snapshot_date"), F.col("platform_account_id"),
           *([F.col("account_nickname")] if keep_unresolved else []), F.col("content_type"), F.col("total_views"), F.col("total_likes"),
           F.col("total_contents")]
    for prefix, name in (("y", "today"), ("m", "month")):
        for x in ("views", "likes", "contents"):
            diff = F.col(f"total_{x}") - F.coalesce(F.col(f"{prefix}_{x}"), F.lit(0))
            out.append(F.greatest(diff, F.lit(0)).alias(f"{name}_{x}"))
    out.append((F.col("total_views") - F.coalesce(F.col("y_views"), F.lit(0)))
               .alias("raw_today_views"))
    out.append((F.col("total_views") - F.coalesce(F.col("m_views"), F.lit(0)))
               .alias("raw_month_views"))
    return cur.select(*out)


# Reference SQL (DuckDB) of the account insight over every platform and day;
# $filter restricts the output rows.
ACCOUNT_INSIGHT_SQL = """
WITH files AS (
  SELECT DISTINCT ON (source_file) * FROM raw_content
), totals AS (
  SELECT platform, dt, account_nickname,
         SUM(COALESCE(views_count, 0))::BIGINT AS total_views,
         SUM(COALESCE(likes_count, 0))::BIGINT AS total_likes,
         SUM(COALESCE(comments_count, 0))::BIGINT AS total_comments,
         COUNT(*)::BIGINT AS total_contents
  FROM files WHERE account_nickname IS NOT NULL GROUP BY ALL
), acc AS (
  SELECT platform, dt, account_nickname, followers_count FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, dt, account_nickname
                                 ORDER BY crawled_at DESC, source_file DESC) AS rn
    FROM raw_account WHERE account_nickname IS NOT NULL) WHERE rn = 1
), res AS (
  SELECT platform_type_id, account_nickname, MIN(platform_account_id) AS platform_account_id
  FROM platform_account GROUP BY ALL HAVING COUNT(*) = 1
), ins AS (
  SELECT t.platform, t.dt AS snapshot_date, t.account_nickname, r.platform_account_id,
         t.total_views, t.total_likes, t.total_comments, t.total_contents,
         a.followers_count AS total_followers,
         CASE WHEN t.total_views = 0 THEN 0.0 ELSE
           floor(least(greatest((t.total_likes + t.total_comments)::DOUBLE
                                / t.total_views::DOUBLE * 1000.0, 0.0), 100.0) * 100.0 + 0.5) / 100.0
         END AS like_score
  FROM totals t
  JOIN acc a ON a.platform = t.platform AND a.dt = t.dt AND a.account_nickname = t.account_nickname
  JOIN res r ON r.platform_type_id = upper(t.platform) AND r.account_nickname = t.account_nickname
)
SELECT * FROM ins WHERE $filter_raw
"""

LIKE_SCORE_CAPPED_SQL = """
SELECT platform_account_id, total_views, total_likes, total_comments,
       CASE WHEN total_views = 0 THEN 0.0 ELSE
         floor(least(greatest((total_likes + total_comments)::DOUBLE
                              / total_views::DOUBLE * 100.0, 0.0), 95.0) * 100.0 + 0.5) / 100.0
       END AS like_score_capped
FROM ($inner_raw)
"""

# Reference SQL of the type insight over every platform and day.
TYPE_INSIGHT_SQL = """
WITH files AS (
  SELECT DISTINCT ON (source_file) * FROM raw_content
), t AS (
  SELECT platform, dt, account_nickname, content_type,
         SUM(COALESCE(views_count, 0))::BIGINT AS v, SUM(COALESCE(likes_count, 0))::BIGINT AS l,
         COUNT(*)::BIGINT AS n
  FROM files WHERE account_nickname IS NOT NULL AND content_type IS NOT NULL GROUP BY ALL
), res AS (
  SELECT platform_type_id, account_nickname, MIN(platform_account_id) AS platform_account_id
  FROM platform_account GROUP BY ALL HAVING COUNT(*) = 1
), ins AS (
  SELECT c.platform, c.dt AS snapshot_date, r.platform_account_id, c.content_type,
         c.v AS total_views, c.l AS total_likes, c.n AS total_contents,
         greatest(c.v - COALESCE(y.v, 0), 0) AS today_views,
         greatest(c.l - COALESCE(y.l, 0), 0) AS today_likes,
         greatest(c.n - COALESCE(y.n, 0), 0) AS today_contents,
         greatest(c.v - COALESCE(m.v, 0), 0) AS month_views,
         greatest(c.l - COALESCE(m.l, 0), 0) AS month_likes,
         greatest(c.n - COALESCE(m.n, 0), 0) AS month_contents,
         c.v - COALESCE(y.v, 0) AS raw_today_views,
         c.v - COALESCE(m.v, 0) AS raw_month_views
  FROM t c
  JOIN res r ON r.platform_type_id = upper(c.platform) AND r.account_nickname = c.account_nickname
  LEFT JOIN t y ON y.platform = c.platform AND y.account_nickname = c.account_nickname
       AND y.content_type = c.content_type AND y.dt = c.dt - INTERVAL 1 DAY
  LEFT JOIN t m ON m.platform = c.platform AND m.account_nickname = c.account_nickname
       AND m.content_type = c.content_type
       AND m.dt = last_day(c.dt - INTERVAL 1 MONTH)
)
SELECT * FROM ins WHERE $filter_raw
"""
