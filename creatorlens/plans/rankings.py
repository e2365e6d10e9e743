"""Daily rankings: popular and trending contents and accounts, own top
contents, and the keyword trend.

Each ranking is a top-k per (platform, day, group) window; ties are broken by
the external id and the file name so ranks are deterministic.  Like the
insights, each function covers every (platform, day) unless restricted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.files import (
    _as_date,
    content_files,
    latest_account_files,
    latest_per_key,
    scope,
)
from creatorlens.operators.resolve import (
    one_account_filter,
    with_account_ids,
    with_category_ids,
    with_content_ids,
)
from creatorlens.operators.topk import top_k

POPULAR_CONTENT_K = 10
POPULAR_INFLUENCER_K = 10
ACCOUNT_TOP_K = 3
TRENDING_K = 10
KEYWORD_K = 10


def _days_with_previous(day):
    if day is None:
        return None, None
    d = _as_date(day)
    return d, [d, d - _dt.timedelta(days=1)]


def _day_files(raw_content: DataFrame, platform, days) -> DataFrame:
    return content_files(raw_content, platform, days,
                         ["account_nickname", "external_content_id", "views_count", "crawled_at"])


def _with_category(files: DataFrame, raw_account: DataFrame, platform, days) -> DataFrame:
    """Files whose nickname's counted account file of that day has a category."""
    cats = (latest_account_files(raw_account, platform, days, ("category_name",),
                                 with_null_nicknames=False)
            .filter(F.col("category_name").isNotNull())
            .select("platform", "dt", "account_nickname", "category_name"))
    return files.filter(F.col("account_nickname").isNotNull()).join(
        cats, ["platform", "dt", "account_nickname"], "inner")


def _best_per_account(files: DataFrame, order, k: int) -> DataFrame:
    """Only an account's own first k files can be among its category's first k.

    An account belongs to one category on a day, so cutting each account to
    its k best files (a partial window limit, combined before the shuffle)
    loses nothing and keeps a large account from reaching the category join
    and ranking whole.
    """
    return top_k(files.filter(F.col("account_nickname").isNotNull()),
                 ["platform", "dt", "account_nickname"], order, k, "_own").drop("_own")


def popular_content(raw_content: DataFrame, raw_account: DataFrame, content: DataFrame,
                    category_type: DataFrame, platform: str | None = None,
                    day=None) -> DataFrame:
    """Top 10 day files by views in each account category."""
    order = [F.col("views_count").desc_nulls_last(),
             F.col("external_content_id").asc_nulls_first(), F.col("source_file").asc()]
    files = _best_per_account(_day_files(raw_content, platform, day), order, POPULAR_CONTENT_K)
    cands = _with_category(files, raw_account, platform, day)
    ranked = top_k(cands, ["platform", "dt", "category_name"], order, POPULAR_CONTENT_K,
                   "content_rank")
    ranked = with_category_ids(with_content_ids(ranked, content), category_type)
    return ranked.select("platform", F.col("dt").alias("snapshot_date"), "category_name",
                         "category_type_id", "content_rank", "external_content_id", "content_id",
                         "account_nickname", "views_count")


def popular_influencer(raw_account: DataFrame, platform_account: DataFrame,
                       category_type: DataFrame, platform: str | None = None,
                       day=None) -> DataFrame:
    """Top 10 counted account files by followers in each category (null is a group)."""
    files = latest_account_files(raw_account, platform, day, ("category_name", "followers_count"))
    ranked = top_k(files, ["platform", "dt", "category_name"],
                   [F.col("followers_count").desc_nulls_last(),
                    F.col("account_nickname").asc_nulls_first(), F.col("source_file").asc()],
                   POPULAR_INFLUENCER_K, "influencer_rank")
    ranked = with_category_ids(with_account_ids(ranked, platform_account, keep_influencer=True),
                               category_type)
    return ranked.select("platform", F.col("dt").alias("snapshot_date"), "category_name",
                         "category_type_id", "influencer_rank", "account_nickname",
                         "platform_account_id", "influencer_id", "followers_count")


def account_top_content(raw_content: DataFrame, platform_account: DataFrame, content: DataFrame,
                        platform: str | None = None, day=None,
                        platform_account_id: int | None = None) -> DataFrame:
    """Each nickname's top 3 day files by views (null nickname is one group)."""
    if platform_account_id is not None:
        raw_content = raw_content.filter(one_account_filter(platform_account, platform_account_id))
    files = content_files(raw_content, platform, day,
                          ["account_nickname", "external_content_id", "views_count"])
    ranked = top_k(files, ["platform", "dt", "account_nickname"],
                   [F.col("views_count").desc_nulls_last(),
                    F.col("external_content_id").asc_nulls_first(), F.col("source_file").asc()],
                   ACCOUNT_TOP_K, "content_rank")
    ranked = with_content_ids(with_account_ids(ranked, platform_account), content)
    if platform_account_id is not None:
        ranked = ranked.filter(F.col("platform_account_id") == platform_account_id)
    return ranked.select("platform", F.col("dt").alias("snapshot_date"), "account_nickname",
                         "platform_account_id", "content_rank", "external_content_id",
                         "content_id", "views_count")


def trending_content(raw_content: DataFrame, raw_account: DataFrame, content: DataFrame,
                     category_type: DataFrame, platform: str | None = None,
                     day=None) -> DataFrame:
    """Top 10 candidates per category by view growth since the day before.

    Yesterday's views come from the latest file of the previous day with the
    same external id; no such file gives a delta of 0.
    """
    d, both = _days_with_previous(day)
    cands = _day_files(raw_content, platform, d).filter(F.col("account_nickname").isNotNull())
    yesterday = None if d is None else [d - _dt.timedelta(days=1)]
    prev = latest_per_key(
        content_files(raw_content, platform, yesterday,
                      ["external_content_id", "views_count", "crawled_at"])
        .filter(F.col("external_content_id").isNotNull()),
        ["platform", "dt", "external_content_id"], ["crawled_at", "source_file"],
        ["views_count"])
    prev = prev.select("platform", F.date_add("dt", 1).alias("dt"), "external_content_id",
                       F.col("views_count").alias("yesterday_views"), F.lit(True).alias("_seen"))
    cands = cands.join(prev, ["platform", "dt", "external_content_id"], "left")
    delta = F.when(F.col("_seen").isNull(), F.lit(0)).otherwise(
        F.col("views_count") - F.col("yesterday_views"))
    cands = cands.withColumn("view_delta", delta.cast("bigint"))
    order = [F.col("view_delta").desc_nulls_last(),
             F.col("external_content_id").asc_nulls_first(), F.col("source_file").asc()]
    cands = _with_category(_best_per_account(cands, order, TRENDING_K), raw_account, platform, d)
    ranked = top_k(cands, ["platform", "dt", "category_name"], order, TRENDING_K, "content_rank")
    ranked = with_category_ids(with_content_ids(ranked, content), category_type)
    return ranked.select("platform", F.col("dt").alias("snapshot_date"), "category_name",
                         "category_type_id", "content_rank", "external_content_id", "content_id",
                         "view_delta")


def trending_influencer(raw_account: DataFrame, platform_account: DataFrame,
                        category_type: DataFrame, platform: str | None = None,
                        day=None) -> DataFrame:
    """Top 10 counted account files per category by follower growth since the day before."""
    d, both = _days_with_previous(day)
    files = latest_account_files(raw_account, platform, both, ("category_name", "followers_count"))
    today = files if d is None else files.filter(F.col("dt") == F.lit(d))
    prev = (files.filter(F.col("account_nickname").isNotNull())
            .select("platform", F.date_add("dt", 1).alias("dt"), "account_nickname",
                    F.col("followers_count").alias("_prev"), F.lit(True).alias("_seen")))
    today = today.join(prev, ["platform", "dt", "account_nickname"], "left")
    delta = F.when(F.col("_seen").isNull(), F.lit(0)).otherwise(
        F.col("followers_count") - F.col("_prev"))
    today = today.withColumn("follower_delta", delta.cast("bigint"))
    ranked = top_k(today, ["platform", "dt", "category_name"],
                   [F.col("follower_delta").desc_nulls_last(),
                    F.col("account_nickname").asc_nulls_first(), F.col("source_file").asc()],
                   TRENDING_K, "influencer_rank")
    ranked = with_category_ids(with_account_ids(ranked, platform_account, keep_influencer=True),
                               category_type)
    return ranked.select("platform", F.col("dt").alias("snapshot_date"), "category_name",
                         "category_type_id", "influencer_rank", "account_nickname",
                         "platform_account_id", "influencer_id", "follower_delta")


def tag_occurrences(raw_content: DataFrame, platform: str | None = None, days=None) -> DataFrame:
    """Every tag element of the day files (nulls and one-character tags dropped)."""
    files = content_files(raw_content, platform, days, ["tags"])
    tags = files.select("platform", "dt", F.explode("tags").alias("keyword"))
    return tags.filter(F.col("keyword").isNotNull() & (F.length("keyword") >= 2))


def keyword_counts(raw_content: DataFrame, platform: str | None = None, days=None) -> DataFrame:
    """Tag frequency per (platform, day, keyword); exact text comparison."""
    return (tag_occurrences(raw_content, platform, days)
            .groupBy("platform", "dt", "keyword").agg(F.count(F.lit(1)).alias("frequency")))


def keyword_trend(raw_content: DataFrame, platform: str | None = None, day=None) -> DataFrame:
    """The day's 10 most frequent tags, ties by keyword."""
    counts = keyword_counts(raw_content, platform, day)
    ranked = top_k(counts, ["platform", "dt"],
                   [F.col("frequency").desc(), F.col("keyword").asc()], KEYWORD_K, "keyword_rank")
    return ranked.select("platform", F.col("dt").alias("snapshot_date"), "keyword_rank",
                         "keyword", "frequency")


def rising_keywords(raw_content: DataFrame, platform: str, day) -> DataFrame:
    """The 10 tags of a platform whose use grew most since the day before, ties by tag.

    Without any file of the day before the growth is unknown: no rows.
    """
    d = _as_date(day)
    yesterday = d - _dt.timedelta(days=1)
    counts = keyword_counts(raw_content, platform, [yesterday, d])

    def on(date) -> Column:
        return F.sum(F.when(F.col("dt") == F.lit(date), F.col("frequency")).otherwise(0))

    rises = (counts.groupBy("platform", "keyword")
             .agg(on(d).alias("frequency"), on(yesterday).alias("previous_frequency"))
             .withColumn("rise", F.col("frequency") - F.col("previous_frequency")).filter("rise > 0"))
    ranked = top_k(rises, ["platform"], [F.col("rise").desc(), F.col("keyword").asc()], KEYWORD_K,
                   "keyword_rank")
    crawled = scope(raw_content, platform, yesterday).select("platform").distinct()
    return ranked.join(crawled, "platform", "left_semi").select(
        "platform", F.lit(d).alias("snapshot_date"), "keyword_rank", "keyword", "frequency",
        "previous_frequency", "rise")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over every platform and day; $filter_raw restricts output.

_DAY_FILES = "SELECT DISTINCT ON (source_file) * FROM raw_content"
_ACCOUNT_FILES = """
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY platform, dt, account_nickname,
                   CASE WHEN account_nickname IS NULL THEN source_file END
      ORDER BY crawled_at DESC, source_file DESC) AS _rn
    FROM raw_account) WHERE _rn = 1"""
_CONTENT_IDS = """SELECT platform_type_id, external_content_id, MIN(content_id) AS content_id
  FROM content GROUP BY ALL"""
_RESOLVED = """SELECT platform_type_id, account_nickname, MIN(platform_account_id) AS platform_account_id,
  MIN(influencer_id) AS influencer_id FROM platform_account GROUP BY ALL HAVING COUNT(*) = 1"""
_CATEGORY = """SELECT category_type_name AS category_name, MIN(category_type_id) AS category_type_id
  FROM category_type GROUP BY ALL"""

POPULAR_CONTENT_SQL = f"""
WITH files AS ({_DAY_FILES}), acc AS ({_ACCOUNT_FILES}),
cands AS (
  SELECT f.*, a.category_name FROM files f
  JOIN acc a ON a.platform = f.platform AND a.dt = f.dt AND a.account_nickname = f.account_nickname
  WHERE a.category_name IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, dt, category_name
      ORDER BY views_count DESC NULLS LAST, external_content_id ASC NULLS FIRST, source_file) AS INTEGER)
      AS content_rank FROM cands
)
SELECT r.platform, r.dt AS snapshot_date, r.category_name, c.category_type_id, r.content_rank,
       r.external_content_id, i.content_id, r.account_nickname, r.views_count
FROM ranked r
LEFT JOIN ({_CONTENT_IDS}) i ON i.platform_type_id = upper(r.platform)
     AND i.external_content_id = r.external_content_id
LEFT JOIN ({_CATEGORY}) c ON c.category_name = r.category_name
WHERE r.content_rank <= 10 AND $filter_raw
"""

POPULAR_INFLUENCER_SQL = f"""
WITH acc AS ({_ACCOUNT_FILES}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, dt, category_name
      ORDER BY followers_count DESC NULLS LAST, account_nickname ASC NULLS FIRST, source_file)
      AS INTEGER) AS influencer_rank FROM acc
)
SELECT r.platform, r.dt AS snapshot_date, r.category_name, c.category_type_id, r.influencer_rank,
       r.account_nickname, a.platform_account_id, a.influencer_id, r.followers_count
FROM ranked r
LEFT JOIN ({_RESOLVED}) a ON a.platform_type_id = upper(r.platform)
     AND a.account_nickname = r.account_nickname
LEFT JOIN ({_CATEGORY}) c ON c.category_name = r.category_name
WHERE r.influencer_rank <= 10 AND $filter_raw
"""

ACCOUNT_TOP_CONTENT_SQL = f"""
WITH files AS ({_DAY_FILES}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, dt, account_nickname
      ORDER BY views_count DESC NULLS LAST, external_content_id ASC NULLS FIRST, source_file)
      AS INTEGER) AS content_rank FROM files
)
SELECT r.platform, r.dt AS snapshot_date, r.account_nickname, a.platform_account_id,
       r.content_rank, r.external_content_id, i.content_id, r.views_count
FROM ranked r
LEFT JOIN ({_RESOLVED}) a ON a.platform_type_id = upper(r.platform)
     AND a.account_nickname = r.account_nickname
LEFT JOIN ({_CONTENT_IDS}) i ON i.platform_type_id = upper(r.platform)
     AND i.external_content_id = r.external_content_id
WHERE r.content_rank <= 3 AND $filter_raw
"""

TRENDING_CONTENT_SQL = f"""
WITH files AS ({_DAY_FILES}), acc AS ({_ACCOUNT_FILES}),
cands AS (
  SELECT f.*, a.category_name FROM files f
  JOIN acc a ON a.platform = f.platform AND a.dt = f.dt AND a.account_nickname = f.account_nickname
  WHERE a.category_name IS NOT NULL
), prev AS (
  SELECT platform, dt, external_content_id, views_count FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, dt, external_content_id
                                 ORDER BY crawled_at DESC, source_file DESC) AS rn
    FROM files WHERE external_content_id IS NOT NULL) WHERE rn = 1
), delta AS (
  SELECT c.*, CASE WHEN p.dt IS NULL THEN 0 ELSE c.views_count - p.views_count END AS view_delta
  FROM cands c LEFT JOIN prev p ON p.platform = c.platform AND p.dt = c.dt - INTERVAL 1 DAY
       AND p.external_content_id = c.external_content_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, dt, category_name
      ORDER BY view_delta DESC NULLS LAST, external_content_id ASC NULLS FIRST, source_file)
      AS INTEGER) AS content_rank FROM delta
)
SELECT r.platform, r.dt AS snapshot_date, r.category_name, c.category_type_id, r.content_rank,
       r.external_content_id, i.content_id, r.view_delta::BIGINT AS view_delta
FROM ranked r
LEFT JOIN ({_CONTENT_IDS}) i ON i.platform_type_id = upper(r.platform)
     AND i.external_content_id = r.external_content_id
LEFT JOIN ({_CATEGORY}) c ON c.category_name = r.category_name
WHERE r.content_rank <= 10 AND $filter_raw
"""

TRENDING_INFLUENCER_SQL = f"""
WITH acc AS ({_ACCOUNT_FILES}),
delta AS (
  SELECT t.*, CASE WHEN p.dt IS NULL THEN 0 ELSE t.followers_count - p.followers_count END
         AS follower_delta
  FROM acc t LEFT JOIN acc p ON p.platform = t.platform AND p.dt = t.dt - INTERVAL 1 DAY
       AND p.account_nickname = t.account_nickname
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, dt, category_name
      ORDER BY follower_delta DESC NULLS LAST, account_nickname ASC NULLS FIRST, source_file)
      AS INTEGER) AS influencer_rank FROM delta
)
SELECT r.platform, r.dt AS snapshot_date, r.category_name, c.category_type_id, r.influencer_rank,
       r.account_nickname, a.platform_account_id, a.influencer_id,
       r.follower_delta::BIGINT AS follower_delta
FROM ranked r
LEFT JOIN ({_RESOLVED}) a ON a.platform_type_id = upper(r.platform)
     AND a.account_nickname = r.account_nickname
LEFT JOIN ({_CATEGORY}) c ON c.category_name = r.category_name
WHERE r.influencer_rank <= 10 AND $filter_raw
"""

KEYWORD_TREND_SQL = f"""
WITH files AS ({_DAY_FILES}),
occ AS (SELECT platform, dt, unnest(tags) AS keyword FROM files WHERE tags IS NOT NULL),
counts AS (SELECT platform, dt, keyword, COUNT(*)::BIGINT AS frequency FROM occ
           WHERE keyword IS NOT NULL AND length(keyword) >= 2 GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY platform, dt
           ORDER BY frequency DESC, keyword) AS INTEGER) AS keyword_rank FROM counts)
SELECT platform, dt AS snapshot_date, keyword_rank, keyword, frequency FROM ranked
WHERE keyword_rank <= 10 AND $filter_raw
"""

RISING_KEYWORDS_SQL = f"""
WITH occ AS (SELECT dt, unnest(tags) AS keyword FROM ({_DAY_FILES}) WHERE platform = $platform AND tags IS NOT NULL),
counts AS (SELECT keyword, COUNT(*) FILTER (dt = $day) AS frequency,
                  COUNT(*) FILTER (dt = $day - INTERVAL 1 DAY) AS previous_frequency
           FROM occ WHERE keyword IS NOT NULL AND length(keyword) >= 2 GROUP BY keyword)
SELECT $platform AS platform, $day AS snapshot_date,
       CAST(row_number() OVER (ORDER BY frequency - previous_frequency DESC, keyword) AS INTEGER) AS keyword_rank,
       keyword, frequency, previous_frequency, frequency - previous_frequency AS rise
FROM counts WHERE frequency > previous_frequency
  AND EXISTS (SELECT 1 FROM raw_content WHERE platform = $platform AND dt = $day - INTERVAL 1 DAY)
ORDER BY keyword_rank LIMIT 10
"""
