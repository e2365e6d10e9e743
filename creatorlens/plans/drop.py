"""Reads over the raw drop itself: inventory, latest observations, and the
records that cannot be matched to stored ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.files import content_files, latest_per_key, scope
from creatorlens.operators.resolve import platform_type, resolved_accounts
from creatorlens.plans.merge import published_ts


def raw_inventory(raw_content: DataFrame, raw_account: DataFrame) -> DataFrame:
    """Distinct files per (platform, dt, entity) plus a 'total' row per day."""
    c = (raw_content.groupBy("platform", "dt")
         .agg(F.count_distinct("source_file").alias("file_count"))
         .withColumn("entity", F.lit("content")))
    a = (raw_account.groupBy("platform", "dt")
         .agg(F.count_distinct("source_file").alias("file_count"))
         .withColumn("entity", F.lit("platform_account")))
    both = c.unionByName(a)
    total = (both.groupBy("platform", "dt").agg(F.sum("file_count").alias("file_count"))
             .withColumn("entity", F.lit("total")))
    return both.unionByName(total).select("platform", "dt", "entity",
                                          F.col("file_count").cast("bigint"))


def latest_content_observation(raw_content: DataFrame) -> DataFrame:
    """Latest raw observation (greatest dt, crawled_at, source_file) of every content, and the number of its files."""
    values = ["account_nickname", "content_type", "views_count", "likes_count", "comments_count"]
    order = ["dt", "crawled_at", "source_file"]
    # Once per file, so that files can be counted in the same pass that finds the last one.
    files = raw_content.filter(F.col("external_content_id").isNotNull()).select(
        "platform", "external_content_id", *order, *values).distinct()
    seen = files.groupBy("platform", "external_content_id").agg(
        F.max(F.struct(*order, *values)).alias("last"), F.count("*").alias("observation_count"))
    return seen.select("platform", "external_content_id", "last.dt", *[f"last.{c}" for c in values],
                       "last.crawled_at", "observation_count")


def content_growth(raw_content: DataFrame) -> DataFrame:
    """Counts of every content on each crawl day and what it gained since its crawl before.

    A day counts its last file.  A gain is null where either count is, and negative
    where a count fell.  ``age_days`` counts from the publish date to the day.
    """
    counts = ["views_count", "likes_count", "comments_count"]
    daily = latest_per_key(raw_content.filter(F.col("external_content_id").isNotNull()), ["platform", "external_content_id", "dt"],
                           ["crawled_at", "source_file"], [*counts, "published_at"])
    # A content has at most one row a day here, so no window grows with the files.
    before = Window.partitionBy("platform", "external_content_id").orderBy("dt")
    return daily.select("platform", "external_content_id", "dt", *counts, F.lag("dt").over(before).alias("previous_dt"),
                        *[(F.col(c) - F.lag(c).over(before)).alias(c.replace("_count", "_gained")) for c in counts],
                        F.date_diff("dt", F.to_date(published_ts(F.col("published_at")))).alias("age_days"))


def unresolved_keys(raw_content: DataFrame, raw_account: DataFrame, platform_account: DataFrame,
                    content: DataFrame, category_type: DataFrame, platform: str | None = None,
                    day=None) -> DataFrame:
    """Keys of a day's files that match no stored id, with the number of files carrying them.

    kind 'account': nicknames (day files or account files) that do not
    resolve to exactly one stored account; 'content': external ids of day
    files with no stored content; 'category': category names of account
    files that are not a known category.
    """
    files = content_files(raw_content, platform, day, ["account_nickname", "external_content_id"])
    accs = scope(raw_account, platform, day).select(
        "source_file", "platform", "dt", "account_nickname", "category_name")

    # Files are counted per key first, so the lookups join one row per key.
    nick_files = (files.select("platform", "dt", "source_file", "account_nickname")
                  .unionByName(accs.select("platform", "dt", "source_file", "account_nickname")))
    nicks = (nick_files.filter(F.col("account_nickname").isNotNull())
             .groupBy("platform", "dt", F.col("account_nickname").alias("raw_key"))
             .agg(F.count_distinct("source_file").alias("file_count"))
             .withColumn("kind", F.lit("account")))
    resolved = resolved_accounts(platform_account).select(
        F.col("platform_type_id").alias("_ptype"), F.col("account_nickname").alias("_key"))
    bad_nick = nicks.join(resolved, (platform_type(F.col("platform")) == F.col("_ptype"))
                          & (F.col("raw_key") == F.col("_key")), "left_anti")
    ext = (files.filter(F.col("external_content_id").isNotNull())
           .groupBy("platform", "dt", F.col("external_content_id").alias("raw_key"))
           .agg(F.count_distinct("source_file").alias("file_count"))
           .withColumn("kind", F.lit("content")))
    known = content.select(F.col("platform_type_id").alias("_ptype"),
                           F.col("external_content_id").alias("_key")).distinct()
    bad_content = ext.join(known, (platform_type(F.col("platform")) == F.col("_ptype"))
                           & (F.col("raw_key") == F.col("_key")), "left_anti")
    names = F.broadcast(category_type.select(F.col("category_type_name").alias("_key")).distinct())
    cats = (accs.filter(F.col("category_name").isNotNull())
            .groupBy("platform", "dt", F.col("category_name").alias("raw_key"))
            .agg(F.count_distinct("source_file").alias("file_count"))
            .withColumn("kind", F.lit("category")))
    bad_cat = cats.join(names, F.col("raw_key") == F.col("_key"), "left_anti")
    cols = ["platform", "dt", "kind", "raw_key", "file_count"]
    return (bad_nick.select(*cols).unionByName(bad_content.select(*cols))
            .unionByName(bad_cat.select(*cols)))


RAW_INVENTORY_SQL = """
WITH c AS (SELECT platform, dt, 'content' AS entity, COUNT(DISTINCT source_file)::BIGINT AS file_count
           FROM raw_content GROUP BY ALL),
a AS (SELECT platform, dt, 'platform_account' AS entity, COUNT(DISTINCT source_file)::BIGINT AS file_count
      FROM raw_account GROUP BY ALL),
b AS (SELECT * FROM c UNION ALL SELECT * FROM a)
SELECT * FROM b
UNION ALL SELECT platform, dt, 'total', SUM(file_count)::BIGINT FROM b GROUP BY platform, dt
"""

LATEST_CONTENT_OBSERVATION_SQL = """
WITH r AS (SELECT * FROM raw_content WHERE external_content_id IS NOT NULL),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY platform, external_content_id
         ORDER BY dt DESC, crawled_at DESC, source_file DESC) AS rn FROM r) WHERE rn = 1),
seen AS (SELECT platform, external_content_id, COUNT(DISTINCT source_file)::BIGINT AS observation_count
         FROM r GROUP BY ALL)
SELECT p.platform, p.external_content_id, p.dt, p.account_nickname, p.content_type, p.views_count,
       p.likes_count, p.comments_count, p.crawled_at, s.observation_count
FROM pick p JOIN seen s USING (platform, external_content_id)
"""

CONTENT_GROWTH_SQL = r"""
WITH l AS (SELECT *, CASE WHEN regexp_matches(published_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$$')
                          THEN TRY_CAST(replace(published_at, 'Z', '') AS TIMESTAMP) END AS published_ts,
                  row_number() OVER (PARTITION BY platform, external_content_id, dt ORDER BY crawled_at DESC, source_file DESC) AS rn
           FROM raw_content WHERE external_content_id IS NOT NULL)
SELECT platform, external_content_id, dt, views_count, likes_count, comments_count, lag(dt) OVER w AS previous_dt,
       views_count - lag(views_count) OVER w AS views_gained, likes_count - lag(likes_count) OVER w AS likes_gained,
       comments_count - lag(comments_count) OVER w AS comments_gained, CAST(dt - CAST(published_ts AS DATE) AS INTEGER) AS age_days
FROM l WHERE rn = 1 WINDOW w AS (PARTITION BY platform, external_content_id ORDER BY dt)
"""

UNRESOLVED_SQL = """
WITH files AS (SELECT DISTINCT source_file, platform, dt, account_nickname, external_content_id
               FROM raw_content WHERE $scope_raw),
accs AS (SELECT DISTINCT source_file, platform, dt, account_nickname, category_name
         FROM raw_account WHERE $scope_raw),
res AS (SELECT platform_type_id, account_nickname FROM platform_account GROUP BY ALL HAVING COUNT(*) = 1),
nicks AS (SELECT platform, source_file, account_nickname AS raw_key FROM files
          UNION ALL SELECT platform, source_file, account_nickname FROM accs),
bad AS (
  SELECT 'account' AS kind, raw_key, source_file FROM nicks n
  WHERE raw_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM res r WHERE r.platform_type_id = upper(n.platform)
        AND r.account_nickname = n.raw_key)
  UNION ALL
  SELECT 'content', external_content_id, source_file FROM files f
  WHERE external_content_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM content c
        WHERE c.platform_type_id = upper(f.platform) AND c.external_content_id = f.external_content_id)
  UNION ALL
  SELECT 'category', category_name, source_file FROM accs a
  WHERE category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_type t
        WHERE t.category_type_name = a.category_name)
)
SELECT kind, raw_key, COUNT(DISTINCT source_file)::BIGINT AS file_count FROM bad GROUP BY ALL
"""
