"""Dashboard reads over the stored insight and ranking histories.

Inputs are history frames: ``history`` holds account insight rows (one per
platform_account_id and snapshot_date), ``type_history`` the type insight
rows, and the ranking histories the rows of the daily ranking jobs.  Point
reads of a single account are filters on these set-based results.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.scores import like_score
from creatorlens.operators.files import _as_date, latest_per_key
from creatorlens.operators.numbering import number_within
from creatorlens.session import checkpoint_root

LOOKBACK_DAYS = 365

SERIES_COLUMNS = ["platform_account_id", "snapshot_date", "total_views", "total_followers",
                  "total_contents", "total_likes", "total_comments", "like_score"]
TYPE_SERIES_COLUMNS = ["platform_account_id", "content_type", "snapshot_date", "total_views",
                       "total_likes", "total_contents", "today_views", "today_likes",
                       "today_contents", "month_views", "month_likes", "month_contents"]


def stored_rows(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the shared checkpoint folder, for several uses."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _window(df: DataFrame, reference) -> DataFrame:
    r = _as_date(reference)
    start = r - _dt.timedelta(days=LOOKBACK_DAYS)
    return df.filter((F.col("snapshot_date") >= F.lit(start)) & (F.col("snapshot_date") <= F.lit(r)))


def account_daily_series(history: DataFrame, reference) -> DataFrame:
    """Insight rows of the 365 days up to ``reference`` (inclusive)."""
    return _window(history, reference).select(*SERIES_COLUMNS)


def account_monthly(history: DataFrame, reference) -> DataFrame:
    """Last snapshot of each month per account within the 365-day window."""
    rows = _window(history, reference).withColumn("month", F.date_format("snapshot_date", "yyyy-MM"))
    last = latest_per_key(rows, ["platform_account_id", "month"], ["snapshot_date"],
                          SERIES_COLUMNS[2:])
    return last.select(*SERIES_COLUMNS, "month")


def views_monthly(history: DataFrame, reference) -> DataFrame:
    """Views of the last snapshot of each month per account."""
    return account_monthly(history, reference).select("platform_account_id", "month", "total_views")


def influencer_overview(history: DataFrame, platform_account: DataFrame, reference) -> DataFrame:
    """Monthly figures of each influencer, summed over its accounts' last rows of the month.

    Deleted accounts count too.  The score is that of the summed figures;
    an account without a row in a month adds nothing to it.
    """
    owners = platform_account.select("platform_account_id", "influencer_id", "platform_type_id")
    totals = ["total_views", "total_followers", "total_likes", "total_comments", "total_contents"]
    sums = (account_monthly(history, reference).join(owners, "platform_account_id")
            .groupBy("influencer_id", "month")
            .agg(F.count(F.lit(1)).alias("account_count"),
                 F.count_distinct("platform_type_id").alias("platform_count"),
                 *[F.sum(c).alias(c) for c in totals]))
    return sums.withColumn("like_score", like_score(F.col("total_likes"), F.col("total_comments"),
                                                    F.col("total_views")))


def latest_account_insight(history: DataFrame) -> DataFrame:
    """Each account's most recent insight row."""
    return latest_per_key(history, ["platform_account_id"], ["snapshot_date"],
                          SERIES_COLUMNS[2:]).select(*SERIES_COLUMNS)


def latest_influencer_insight(history: DataFrame, platform_account: DataFrame) -> DataFrame:
    """Each influencer's accounts with their most recent insight row."""
    links = platform_account.select("platform_account_id", "influencer_id")
    return latest_account_insight(history).join(links, "platform_account_id").select(
        *SERIES_COLUMNS, "influencer_id")


def type_daily_series(type_history: DataFrame, reference) -> DataFrame:
    """Per-type insight rows of the 365 days up to ``reference``."""
    return _window(type_history, reference).select(*TYPE_SERIES_COLUMNS)


def type_monthly(type_history: DataFrame, reference) -> DataFrame:
    """Last per-type snapshot of each month per account and content type."""
    rows = _window(type_history, reference).withColumn("month",
                                                       F.date_format("snapshot_date", "yyyy-MM"))
    last = latest_per_key(rows, ["platform_account_id", "content_type", "month"],
                          ["snapshot_date"], TYPE_SERIES_COLUMNS[3:])
    return last.select(*TYPE_SERIES_COLUMNS, "month")


def influencer_followers_on_date(history: DataFrame, platform_account: DataFrame, day) -> DataFrame:
    """Followers of each influencer summed over its accounts' rows of ``day``."""
    rows = history.filter(F.col("snapshot_date") == F.lit(_as_date(day)))
    links = platform_account.select("platform_account_id", "influencer_id")
    return (rows.join(links, "platform_account_id")
            .groupBy("influencer_id", "snapshot_date")
            .agg(F.sum("total_followers").alias("total_followers")))


def influencer_daily_series(history: DataFrame, platform_account: DataFrame, reference) -> DataFrame:
    """Insight rows of every influencer's accounts over the 365-day window."""
    links = platform_account.select("platform_account_id", "influencer_id")
    return _window(history, reference).join(links, "platform_account_id").select(
        "influencer_id", "platform_account_id", "snapshot_date", "total_views", "total_followers",
        "total_contents", "like_score")


def influencer_latest_followers(history: DataFrame, platform_account: DataFrame) -> DataFrame:
    """Followers of each influencer's latest insight row among its accounts.

    Latest is the greatest snapshot_date, then the greatest account id.
    """
    links = platform_account.select("platform_account_id", "influencer_id")
    rows = history.join(links, "platform_account_id")
    return latest_per_key(rows, ["influencer_id"], ["snapshot_date", "platform_account_id"],
                          ["total_followers"]).select(
        "influencer_id", F.col("total_followers").alias("_followers"))


def latest_rankings(content_ranks: DataFrame, influencer_ranks: DataFrame, history: DataFrame,
                    platform_account: DataFrame, content_rank_col: str = "content_rank",
                    influencer_rank_col: str = "influencer_rank") -> DataFrame:
    """The latest stored ranking per (kind, platform, category).

    Rows need an entity id and a category id; an entity keeps its best rank
    of a day.  Influencers carry the followers of their latest insight row
    (0 when there is none).
    """
    c = (content_ranks.filter(F.col("content_id").isNotNull() & F.col("category_type_id").isNotNull())
         .select(F.lit("content").alias("kind"), "platform", "category_type_id", "snapshot_date",
                 F.col(content_rank_col).alias("rank_no"), F.col("content_id").alias("entity_id")))
    i = (influencer_ranks.filter(F.col("influencer_id").isNotNull()
                                 & F.col("category_type_id").isNotNull())
         .select(F.lit("influencer").alias("kind"), "platform", "category_type_id", "snapshot_date",
                 F.col(influencer_rank_col).alias("rank_no"),
                 F.col("influencer_id").alias("entity_id")))
    best = (c.unionByName(i)
            .groupBy("kind", "platform", "category_type_id", "snapshot_date", "entity_id")
            .agg(F.min("rank_no").alias("rank_no")))
    newest = (best.groupBy("kind", "platform", "category_type_id")
              .agg(F.max("snapshot_date").alias("snapshot_date")))
    current = best.join(newest, ["kind", "platform", "category_type_id", "snapshot_date"])
    followers = influencer_latest_followers(history, platform_account)
    current = current.join(followers, (F.col("kind") == F.lit("influencer"))
                           & (F.col("entity_id") == F.col("influencer_id")), "left")
    return current.select(
        "kind", "platform", "category_type_id", "snapshot_date", F.col("rank_no").cast("int"),
        "entity_id",
        F.when(F.col("kind") == F.lit("influencer"), F.coalesce(F.col("_followers"), F.lit(0)))
        .cast("bigint").alias("followers"))


def my_popular_latest(top_history: DataFrame) -> DataFrame:
    """Each account's own top contents from its most recent ranking day."""
    rows = (top_history.filter(F.col("platform_account_id").isNotNull()
                               & F.col("content_id").isNotNull())
            .groupBy("platform_account_id", "content_id", "snapshot_date")
            .agg(F.min("content_rank").alias("content_rank")))
    newest = rows.groupBy("platform_account_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    return rows.join(newest, ["platform_account_id", "snapshot_date"]).select(
        "platform_account_id", "snapshot_date", "content_rank", "content_id")


def latest_keywords(keyword_history: DataFrame) -> DataFrame:
    """The most recent keyword list of each platform, in rank order."""
    ranked = F.sort_array(F.collect_list(F.struct("keyword_rank", "keyword")))
    return newest_keywords(keyword_history.groupBy("platform", "snapshot_date").agg(
        F.transform(ranked, lambda s: s["keyword"]).alias("keywords")))


def newest_keywords(lists: DataFrame) -> DataFrame:
    """The last of each platform's stored daily keyword lists."""
    return latest_per_key(lists, ["platform"], ["snapshot_date"], ["keywords"]).select("platform", "snapshot_date", "keywords")


def account_standing(history: DataFrame, platform_account: DataFrame) -> DataFrame:
    """Where each live account stands among those of its platform and category, by its latest insight row.

    A standing is the share of the other accounts that have a lower value, among those
    that have one: followers, views per content and engagement score.  Accounts without
    a category are compared with each other.
    """
    live = platform_account.filter(~F.col("is_deleted")).select("platform_account_id", "platform_type_id", "category_type_id")
    rows = latest_account_insight(history).join(live, "platform_account_id").select(
        *live.columns, F.concat_ws(":", "platform_type_id", F.col("category_type_id").cast("string")).alias("peers"),
        F.col("total_followers").cast("double").alias("followers"),
        (F.col("total_views") / F.when(F.col("total_contents") > 0, F.col("total_contents"))).alias("views"),
        F.col("like_score").alias("score")).transform(stored_rows)
    out = rows.join(rows.groupBy("peers").agg((F.count("*") - 1).alias("peer_count")), "peers")
    for value in ("followers", "views", "score"):
        # A category may hold most accounts: their order is found over many partitions.
        placed = number_within(rows.filter(F.col(value).isNotNull()).select("peers", value, "platform_account_id"),
                               "peers", [F.col(value), F.col("platform_account_id")], "place")
        lower = placed.groupBy("peers", value).agg((F.min("place") - 1).alias("lower"))
        others = placed.groupBy("peers").agg((F.count("*") - 1).alias("others"))
        share = F.col("lower") / F.when(F.col("others") > 0, F.col("others"))
        out = (out.join(lower, ["peers", value], "left").join(others, "peers", "left")
               .withColumn(f"{value}_standing", share).drop("lower", "others"))
    return out.select(*live.columns, "peer_count", "followers_standing", "views_standing", "score_standing")


# ---------------------------------------------------------------- reference SQL
# $history_raw / $type_history_raw are the history statements (subqueries).

ACCOUNT_DAILY_SERIES_SQL = """
SELECT platform_account_id, snapshot_date, total_views, total_followers, total_contents,
       total_likes, total_comments, like_score
FROM ($history_raw) WHERE snapshot_date BETWEEN $reference - INTERVAL 365 DAY AND $reference
"""

ACCOUNT_MONTHLY_SQL = """
SELECT platform_account_id, snapshot_date, total_views, total_followers, total_contents,
       total_likes, total_comments, like_score, month FROM (
  SELECT *, strftime(snapshot_date, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY platform_account_id, strftime(snapshot_date, '%Y-%m')
                            ORDER BY snapshot_date DESC) AS rn
  FROM ($history_raw) WHERE snapshot_date BETWEEN $reference - INTERVAL 365 DAY AND $reference)
WHERE rn = 1
"""

VIEWS_MONTHLY_SQL = """
SELECT platform_account_id, month, total_views FROM (""" + ACCOUNT_MONTHLY_SQL + ")"

INFLUENCER_OVERVIEW_SQL = """
SELECT *, CASE WHEN total_views = 0 THEN 0.0
               ELSE floor(greatest(least((total_likes + total_comments) / total_views * 1000.0, 100.0), 0.0)
                          * 100.0 + 0.5) / 100.0 END AS like_score
FROM (SELECT influencer_id, month, COUNT(*) AS account_count, COUNT(DISTINCT platform_type_id) AS platform_count,
             SUM(total_views)::BIGINT AS total_views, SUM(total_followers)::BIGINT AS total_followers,
             SUM(total_likes)::BIGINT AS total_likes, SUM(total_comments)::BIGINT AS total_comments,
             SUM(total_contents)::BIGINT AS total_contents
      FROM (""" + ACCOUNT_MONTHLY_SQL + """) JOIN platform_account USING (platform_account_id)
      GROUP BY influencer_id, month)
"""

LATEST_ACCOUNT_INSIGHT_SQL = """
SELECT platform_account_id, snapshot_date, total_views, total_followers, total_contents,
       total_likes, total_comments, like_score FROM (
  SELECT *, row_number() OVER (PARTITION BY platform_account_id ORDER BY snapshot_date DESC) AS rn
  FROM ($history_raw)) WHERE rn = 1
"""

LATEST_INFLUENCER_INSIGHT_SQL = """
SELECT l.*, p.influencer_id FROM (""" + LATEST_ACCOUNT_INSIGHT_SQL + """) l
JOIN platform_account p USING (platform_account_id)
"""

TYPE_DAILY_SERIES_SQL = """
SELECT platform_account_id, content_type, snapshot_date, total_views, total_likes, total_contents,
       today_views, today_likes, today_contents, month_views, month_likes, month_contents
FROM ($type_history_raw) WHERE snapshot_date BETWEEN $reference - INTERVAL 365 DAY AND $reference
"""

TYPE_MONTHLY_SQL = """
SELECT platform_account_id, content_type, snapshot_date, total_views, total_likes, total_contents,
       today_views, today_likes, today_contents, month_views, month_likes, month_contents, month
FROM (
  SELECT *, strftime(snapshot_date, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY platform_account_id, content_type,
                            strftime(snapshot_date, '%Y-%m') ORDER BY snapshot_date DESC) AS rn
  FROM ($type_history_raw) WHERE snapshot_date BETWEEN $reference - INTERVAL 365 DAY AND $reference)
WHERE rn = 1
"""

INFLUENCER_FOLLOWERS_ON_DATE_SQL = """
SELECT p.influencer_id, h.snapshot_date, SUM(h.total_followers)::BIGINT AS total_followers
FROM ($history_raw) h JOIN platform_account p USING (platform_account_id)
WHERE h.snapshot_date = $day GROUP BY ALL
"""

INFLUENCER_DAILY_SERIES_SQL = """
SELECT p.influencer_id, h.platform_account_id, h.snapshot_date, h.total_views, h.total_followers,
       h.total_contents, h.like_score
FROM ($history_raw) h JOIN platform_account p USING (platform_account_id)
WHERE h.snapshot_date BETWEEN $reference - INTERVAL 365 DAY AND $reference
"""

LATEST_RANKINGS_SQL = """
WITH u AS (
  SELECT 'content' AS kind, platform, category_type_id, snapshot_date, content_rank AS rank_no,
         content_id AS entity_id FROM ($content_ranks_raw)
  WHERE content_id IS NOT NULL AND category_type_id IS NOT NULL
  UNION ALL
  SELECT 'influencer', platform, category_type_id, snapshot_date, influencer_rank, influencer_id
  FROM ($influencer_ranks_raw) WHERE influencer_id IS NOT NULL AND category_type_id IS NOT NULL
), best AS (
  SELECT kind, platform, category_type_id, snapshot_date, entity_id, MIN(rank_no) AS rank_no
  FROM u GROUP BY ALL
), cur AS (
  SELECT * FROM best b WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM best x
    WHERE x.kind = b.kind AND x.platform = b.platform AND x.category_type_id = b.category_type_id)
), fol AS (
  SELECT influencer_id, total_followers FROM (
    SELECT p.influencer_id, h.total_followers, row_number() OVER (PARTITION BY p.influencer_id
           ORDER BY h.snapshot_date DESC, h.platform_account_id DESC) AS rn
    FROM ($history_raw) h JOIN platform_account p USING (platform_account_id)) WHERE rn = 1
)
SELECT c.kind, c.platform, c.category_type_id, c.snapshot_date, CAST(c.rank_no AS INTEGER) AS rank_no,
       c.entity_id,
       CASE WHEN c.kind = 'influencer' THEN COALESCE(f.total_followers, 0) END::BIGINT AS followers
FROM cur c LEFT JOIN fol f ON c.kind = 'influencer' AND f.influencer_id = c.entity_id
"""

MY_POPULAR_LATEST_SQL = """
WITH r AS (
  SELECT platform_account_id, content_id, snapshot_date, MIN(content_rank) AS content_rank
  FROM ($top_raw) WHERE platform_account_id IS NOT NULL AND content_id IS NOT NULL GROUP BY ALL
)
SELECT platform_account_id, snapshot_date, content_rank, content_id FROM r
WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM r x WHERE x.platform_account_id = r.platform_account_id)
"""

LATEST_KEYWORDS_SQL = """
WITH l AS (SELECT platform, snapshot_date, list(keyword ORDER BY keyword_rank) AS keywords
           FROM ($keywords_raw) GROUP BY ALL)
SELECT platform, snapshot_date, keywords FROM l
WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM l x WHERE x.platform = l.platform)
"""

ACCOUNT_STANDING_SQL = """
WITH l AS (SELECT p.platform_account_id, p.platform_type_id, p.category_type_id, h.total_followers AS f,
                  h.total_views / h.total_contents AS v, h.like_score AS s
           FROM (""" + LATEST_ACCOUNT_INSIGHT_SQL + """) h JOIN platform_account p USING (platform_account_id) WHERE NOT p.is_deleted)
SELECT a.platform_account_id, any_value(a.platform_type_id), any_value(a.category_type_id), count(b.platform_account_id) AS peer_count,
       CASE WHEN any_value(a.f) IS NOT NULL THEN count(*) FILTER (b.f < a.f) / nullif(count(b.f), 0) END AS followers_standing,
       CASE WHEN any_value(a.v) IS NOT NULL THEN count(*) FILTER (b.v < a.v) / nullif(count(b.v), 0) END AS views_standing,
       CASE WHEN any_value(a.s) IS NOT NULL THEN count(*) FILTER (b.s < a.s) / nullif(count(b.s), 0) END AS score_standing
FROM l a LEFT JOIN l b ON b.platform_type_id = a.platform_type_id AND b.category_type_id IS NOT DISTINCT FROM a.category_type_id
     AND b.platform_account_id <> a.platform_account_id
GROUP BY a.platform_account_id
"""
