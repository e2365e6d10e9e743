"""Reads of the stored tables: content lists and details, similar contents,
account listings, type listing, duplicate checks and content-field rules."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.text import hashtags, parse_tag_list, tag_list_json
from creatorlens.operators.files import latest_per_key
from creatorlens.operators.numbering import number_within
from creatorlens.operators.topk import top_k
from creatorlens.plans.dashboards import latest_account_insight


@dataclass(frozen=True)
class UrlRules:
    """How a platform builds content and account URLs from external ids."""

    video_shorts_prefix: str = "https://www.youtube.com/shorts/"
    video_watch_prefix: str = "https://www.youtube.com/watch?v="
    channel_prefix: str = "https://www.youtube.com/channel/"
    post_prefix: str = "https://www.instagram.com/p/"
    post_suffix: str = "/"


def content_list(content: DataFrame, platform_account: DataFrame) -> DataFrame:
    """Contents of every active account, newest first (position 1..n per account)."""
    active = platform_account.filter(F.col("is_deleted") == F.lit(False)).select(
        "platform_account_id")
    rows = content.join(active, "platform_account_id", "left_semi").select(
        "platform_account_id", "content_id", "content_type_id", "title", "published_at",
        "total_views", "total_likes", "total_comments", "thumbnail_id")
    # Numbered over range partitions, so an account holding a large share of
    # all contents is spread over many tasks instead of one window partition.
    numbered = number_within(rows, "platform_account_id",
                             [F.col("published_at").desc_nulls_last(), F.col("content_id").desc()],
                             "position")
    return numbered.select("platform_account_id", "position", "content_id", "content_type_id",
                           "title", "published_at", "total_views", "total_likes",
                           "total_comments", "thumbnail_id")


def content_detail(content: DataFrame, day_ranks: DataFrame) -> DataFrame:
    """Every content with its best popular rank of the day and its parsed tags.

    ``day_ranks``: popular-content rows (content_id, content_rank) of the day.
    """
    best = (day_ranks.filter(F.col("content_id").isNotNull())
            .groupBy("content_id").agg(F.min("content_rank").alias("content_rank")))
    return content.join(best, "content_id", "left").select(
        "content_id", "platform_account_id", "title", "description", "duration_seconds",
        "content_url", "published_at", "total_views", F.col("content_rank").cast("int"),
        parse_tag_list(F.col("tags_json")).alias("tags"))


SIMILAR_K = 3
_EPOCH = _dt.datetime(1970, 1, 1)  # wall-clock epoch; published_at has no time zone
DURATION_TOLERANCE_S = 300


def similar_content(content: DataFrame, platform_account: DataFrame,
                    history: DataFrame) -> DataFrame:
    """Three most similar contents of every stored content.

    Candidates share platform, content type and account category, have a
    duration within 300 s of the base (or none), belong to an account with
    insight history, and rank by the account's latest followers, then newest
    publication, then id.

    No pairs are enumerated: per (group, duration) only the best four
    candidates matter, and the best four within +-300 s of every base
    duration come from a sliding range window over those per-duration
    winners, whose size is bounded by the duration domain, not the data.
    Bases then look up their (group, duration) answer by equality.
    """
    group = ["platform_type_id", "content_type_id", "category_type_id"]
    cat = platform_account.select("platform_account_id", "category_type_id")
    rows = content.join(cat, "platform_account_id").filter(F.col("category_type_id").isNotNull())
    base = rows.select(*group, "content_id",
                       F.coalesce("duration_seconds", F.lit(0)).alias("b"))
    followers = latest_account_insight(history).select(
        "platform_account_id", F.col("total_followers").alias("followers"))
    cands = rows.join(followers, "platform_account_id")
    key = F.struct(
        F.col("followers").isNull().alias("f_null"),
        F.coalesce(-F.col("followers"), F.lit(0)).alias("f"),
        F.col("published_at").isNull().alias("p_null"),
        F.coalesce(-F.timestamp_diff("MICROSECOND", F.lit(_EPOCH), F.col("published_at")),
                   F.lit(0)).alias("p"),
        F.col("content_id").alias("id"))
    cands = cands.select(*group, "duration_seconds", key.alias("k"))
    keep = SIMILAR_K + 1  # one more, since a base never lists itself
    undated = (top_k(cands.filter(F.col("duration_seconds").isNull()), group, [F.col("k")], keep,
                     "_r")
               .groupBy(*group).agg(F.collect_list("k").alias("undated")))
    dated = top_k(cands.filter(F.col("duration_seconds").isNotNull()),
                  [*group, "duration_seconds"], [F.col("k")], keep, "_r")
    marks = base.select(*group, F.col("b").alias("pos")).distinct().withColumn(
        "k", F.lit(None).cast(cands.schema["k"].dataType)).withColumn("is_base", F.lit(True))
    points = dated.select(*group, F.col("duration_seconds").cast("long").alias("pos"), "k",
                          F.lit(False).alias("is_base"))
    w = (Window.partitionBy(*group).orderBy("pos")
         .rangeBetween(-DURATION_TOLERANCE_S, DURATION_TOLERANCE_S))
    near = (points.unionByName(marks.withColumn("pos", F.col("pos").cast("long")))
            .withColumn("near", F.collect_list("k").over(w))
            .filter("is_base")
            .select(*group, F.col("pos").alias("b"),
                    F.slice(F.sort_array("near"), 1, keep).alias("near")))
    joined = (base.join(near, [*group, "b"], "left").join(undated, group, "left"))
    merged = F.sort_array(F.filter(
        F.concat(F.coalesce("near", F.array()), F.coalesce("undated", F.array())),
        lambda s: s["id"] != F.col("content_id")))
    best = joined.select("content_id", F.slice(merged, 1, SIMILAR_K).alias("best"))
    return best.select("content_id", F.posexplode("best").alias("pos", "s")).select(
        "content_id", (F.col("pos") + 1).cast("int").alias("similar_rank"),
        F.col("s.id").alias("similar_content_id"))


def active_accounts(platform_account: DataFrame, influencer: DataFrame) -> DataFrame:
    """Every influencer's active platform accounts."""
    infl = influencer.select("influencer_id").distinct()
    return (platform_account.filter(F.col("is_deleted") == F.lit(False))
            .join(infl, "influencer_id", "left_semi")
            .select("influencer_id", "platform_account_id", "platform_type_id",
                    "external_account_id", "account_nickname", "account_url", "category_type_id",
                    "account_profile_image_id"))


def collection_worklist(platform_account: DataFrame, content: DataFrame, platform_type: str,
                        day) -> DataFrame:
    """Active accounts of a platform with no stored content refreshed on ``day``."""
    fresh = content.filter(F.col("snapshot_date") == F.lit(day)).select("platform_account_id")
    return (platform_account.filter((F.col("platform_type_id") == F.lit(platform_type))
                                    & (F.col("is_deleted") == F.lit(False)))
            .join(fresh, "platform_account_id", "left_anti")
            .select("platform_account_id", "account_nickname", "external_account_id"))


def account_content_stats(content: DataFrame, platform_account: DataFrame) -> DataFrame:
    """Content count and summed totals per stored account (0 when none)."""
    stats = (content.groupBy("platform_account_id")
             .agg(F.count(F.lit(1)).alias("content_count"),
                  F.sum("total_views").alias("total_views"),
                  F.sum("total_likes").alias("total_likes"),
                  F.sum("total_comments").alias("total_comments")))
    out = platform_account.select("platform_account_id").join(stats, "platform_account_id", "left")
    return out.select("platform_account_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("content_count", "total_views", "total_likes", "total_comments")])


def accounts_with_content_type(content: DataFrame, platform_account: DataFrame) -> DataFrame:
    """Distinct (content type, account) pairs of stored accounts."""
    pairs = content.select("content_type_id", "platform_account_id").distinct()
    return pairs.join(platform_account.select("platform_account_id"), "platform_account_id",
                      "left_semi").select("content_type_id", "platform_account_id")


def type_listing(category_type: DataFrame, platform_account: DataFrame,
                 content: DataFrame) -> DataFrame:
    """Lookup listing of category, platform and content types in use."""
    cats = category_type.select(F.lit("category").alias("kind"),
                                F.col("category_type_id").cast("string").alias("type_id"),
                                F.col("category_type_name").alias("type_name"))
    plats = (platform_account.select("platform_type_id")
             .unionByName(content.select("platform_type_id")).distinct()
             .select(F.lit("platform").alias("kind"), F.col("platform_type_id").alias("type_id"),
                     F.col("platform_type_id").alias("type_name")))
    ctypes = (content.select("content_type_id").distinct()
              .select(F.lit("content").alias("kind"), F.col("content_type_id").alias("type_id"),
                      F.col("content_type_id").alias("type_name")))
    return cats.unionByName(plats).unionByName(ctypes)


def duplicates(df: DataFrame, keys: list[str], id_col: str, ids_name: str) -> DataFrame:
    """Keys held by two or more rows, with the count and the ids ascending.

    The per-key aggregate is combined map-side; only duplicated keys (a
    handful by construction) carry an id list.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
              .filter(F.col("row_count") >= 2))
    dup_rows = df.join(counts.select(*keys), keys, "left_semi")
    ids = dup_rows.groupBy(*keys).agg(F.sort_array(F.collect_list(id_col)).alias(ids_name))
    return counts.join(ids, keys).select(*keys, "row_count", ids_name)


def duplicate_influencer_nicknames(influencer: DataFrame) -> DataFrame:
    return duplicates(influencer, ["nickname"], "influencer_id", "influencer_ids")


def duplicate_active_accounts(platform_account: DataFrame) -> DataFrame:
    active = platform_account.filter(F.col("is_deleted") == F.lit(False))
    return duplicates(active, ["influencer_id", "platform_type_id", "external_account_id"],
                      "platform_account_id", "platform_account_ids")


def duplicate_contents(content: DataFrame) -> DataFrame:
    return duplicates(content, ["platform_type_id", "external_content_id"], "content_id",
                      "content_ids")


def expected_content_url(platform_type_id, content_type_id, external_id, rules: UrlRules):
    video = F.when(content_type_id == F.lit("VIDEO_SHORT"),
                   F.concat(F.lit(rules.video_shorts_prefix), external_id)).otherwise(
        F.concat(F.lit(rules.video_watch_prefix), external_id))
    post = F.concat(F.lit(rules.post_prefix), external_id, F.lit(rules.post_suffix))
    return (F.when(platform_type_id == F.lit("YOUTUBE"), video)
            .when(platform_type_id == F.lit("INSTAGRAM"), post))


def content_urls(content: DataFrame, rules: UrlRules = UrlRules()) -> DataFrame:
    """Expected URL of each stored content and whether the stored one matches."""
    exp = expected_content_url(F.col("platform_type_id"), F.col("content_type_id"),
                               F.col("external_content_id"), rules)
    return content.select("content_id", exp.alias("expected_url"),
                          F.coalesce(F.col("content_url") == exp, F.lit(False)).alias("matches"))


def content_tags_parse(content: DataFrame) -> DataFrame:
    """Keyword JSON of each content parsed (bad JSON as []) and written back compactly."""
    tags = parse_tag_list(F.col("tags_json"))
    return content.select("content_id", tags.alias("tags"), tag_list_json(tags).alias("tags_json_out"))


def content_hashtags(content: DataFrame) -> DataFrame:
    """Hashtags of every stored content description."""
    return content.select("content_id", hashtags(F.col("description")).alias("tags"))


def latest_comment_insight(content_comment_insight: DataFrame, content: DataFrame) -> DataFrame:
    """The newest comment analysis of each stored content (by day, then creation time, then id).

    Missing comment lists and unreadable keyword texts read as empty lists.
    """
    none = F.array().cast("array<string>")
    latest = latest_per_key(
        content_comment_insight.withColumn("keywords", parse_tag_list(F.col("keywords_json"))),
        ["content_id"], ["snapshot_date", "created_at", "content_comment_insight_id"],
        ["positive_comments", "negative_comments", "like_score", "summary_text", "keywords"])
    return latest.join(content.select("content_id"), "content_id", "left_semi").select(
        "content_id", "snapshot_date", F.coalesce("positive_comments", none).alias("positive_comments"),
        F.coalesce("negative_comments", none).alias("negative_comments"), "like_score", "summary_text", "keywords")


# ---------------------------------------------------------------- reference SQL

CONTENT_LIST_SQL = """
SELECT c.platform_account_id,
       CAST(row_number() OVER (PARTITION BY c.platform_account_id
            ORDER BY c.published_at DESC NULLS LAST, c.content_id DESC) AS INTEGER) AS position,
       c.content_id, c.content_type_id, c.title, c.published_at, c.total_views, c.total_likes,
       c.total_comments, c.thumbnail_id
FROM content c WHERE c.platform_account_id IN
  (SELECT platform_account_id FROM platform_account WHERE is_deleted = FALSE)
"""

CONTENT_DETAIL_SQL = """
SELECT c.content_id, c.platform_account_id, c.title, c.description, c.duration_seconds,
       c.content_url, c.published_at, c.total_views, CAST(r.content_rank AS INTEGER) AS content_rank,
       CASE WHEN json_valid(c.tags_json) AND json_type(c.tags_json) = 'ARRAY'
                 AND len(json_extract_string(c.tags_json, '$$[*]')) = json_array_length(c.tags_json)
                 AND list_bool_and(list_transform(json_extract(c.tags_json, '$$[*]'),
                                                  lambda x: json_type(x) = 'VARCHAR'))
            THEN json_extract_string(c.tags_json, '$$[*]') ELSE []::VARCHAR[] END AS tags
FROM content c LEFT JOIN (
  SELECT content_id, MIN(content_rank) AS content_rank FROM ($ranks_raw)
  WHERE content_id IS NOT NULL GROUP BY ALL) r USING (content_id)
"""

SIMILAR_CONTENT_SQL = """
WITH acc AS (SELECT platform_account_id, category_type_id FROM platform_account),
rows AS (SELECT c.*, a.category_type_id FROM content c JOIN acc a USING (platform_account_id)
         WHERE a.category_type_id IS NOT NULL),
fol AS (SELECT platform_account_id, total_followers AS followers FROM (
          SELECT *, row_number() OVER (PARTITION BY platform_account_id ORDER BY snapshot_date DESC) rn
          FROM ($history_raw)) WHERE rn = 1),
cands AS (SELECT r.*, f.followers FROM rows r JOIN fol f USING (platform_account_id)),
pairs AS (
  SELECT b.content_id, c.content_id AS similar_content_id,
         row_number() OVER (PARTITION BY b.content_id ORDER BY c.followers DESC NULLS LAST,
                            c.published_at DESC NULLS LAST, c.content_id) AS rk
  FROM rows b JOIN cands c ON c.platform_type_id = b.platform_type_id
   AND c.content_type_id = b.content_type_id AND c.category_type_id = b.category_type_id
   AND c.content_id <> b.content_id
   AND (c.duration_seconds IS NULL OR c.duration_seconds BETWEEN COALESCE(b.duration_seconds, 0) - 300
                                                          AND COALESCE(b.duration_seconds, 0) + 300))
SELECT content_id, CAST(rk AS INTEGER) AS similar_rank, similar_content_id FROM pairs WHERE rk <= 3
"""

ACTIVE_ACCOUNTS_SQL = """
SELECT influencer_id, platform_account_id, platform_type_id, external_account_id, account_nickname,
       account_url, category_type_id, account_profile_image_id
FROM platform_account WHERE is_deleted = FALSE AND influencer_id IN (SELECT influencer_id FROM influencer)
"""

COLLECTION_WORKLIST_SQL = """
SELECT platform_account_id, account_nickname, external_account_id FROM platform_account p
WHERE platform_type_id = $platform_type AND is_deleted = FALSE AND NOT EXISTS (
  SELECT 1 FROM content c WHERE c.platform_account_id = p.platform_account_id AND c.snapshot_date = $day)
"""

ACCOUNT_CONTENT_STATS_SQL = """
SELECT p.platform_account_id, COUNT(c.content_id)::BIGINT AS content_count,
       COALESCE(SUM(c.total_views), 0)::BIGINT AS total_views,
       COALESCE(SUM(c.total_likes), 0)::BIGINT AS total_likes,
       COALESCE(SUM(c.total_comments), 0)::BIGINT AS total_comments
FROM platform_account p LEFT JOIN content c USING (platform_account_id) GROUP BY p.platform_account_id
"""

ACCOUNTS_WITH_CONTENT_TYPE_SQL = """
SELECT DISTINCT content_type_id, platform_account_id FROM content
WHERE platform_account_id IN (SELECT platform_account_id FROM platform_account)
"""

TYPE_LISTING_SQL = """
SELECT 'category' AS kind, CAST(category_type_id AS VARCHAR) AS type_id, category_type_name AS type_name
FROM category_type
UNION ALL SELECT 'platform', t, t FROM (SELECT platform_type_id AS t FROM platform_account
                                       UNION SELECT platform_type_id FROM content)
UNION ALL SELECT 'content', t, t FROM (SELECT DISTINCT content_type_id AS t FROM content)
"""

DUPLICATE_INFLUENCER_NICKNAMES_SQL = """
SELECT nickname, COUNT(*)::BIGINT AS row_count, list_sort(list(influencer_id)) AS influencer_ids
FROM influencer GROUP BY nickname HAVING COUNT(*) >= 2
"""

DUPLICATE_ACTIVE_ACCOUNTS_SQL = """
SELECT influencer_id, platform_type_id, external_account_id, COUNT(*)::BIGINT AS row_count,
       list_sort(list(platform_account_id)) AS platform_account_ids
FROM platform_account WHERE is_deleted = FALSE GROUP BY ALL HAVING COUNT(*) >= 2
"""

DUPLICATE_CONTENTS_SQL = """
SELECT platform_type_id, external_content_id, COUNT(*)::BIGINT AS row_count,
       list_sort(list(content_id)) AS content_ids
FROM content GROUP BY ALL HAVING COUNT(*) >= 2
"""

CONTENT_URLS_SQL = """
SELECT content_id, e AS expected_url, COALESCE(content_url = e, FALSE) AS matches FROM (
  SELECT *, CASE WHEN platform_type_id = 'YOUTUBE' THEN
              CASE WHEN content_type_id = 'VIDEO_SHORT' THEN $shorts || external_content_id
                   ELSE $watch || external_content_id END
            WHEN platform_type_id = 'INSTAGRAM' THEN $post || external_content_id || $post_suffix
            END AS e FROM content)
"""

_TAGS_OF_JSON = """CASE WHEN json_valid(tags_json) AND json_type(tags_json) = 'ARRAY'
                 AND len(json_extract_string(tags_json, '$$[*]')) = json_array_length(tags_json)
                 AND list_bool_and(list_transform(json_extract(tags_json, '$$[*]'),
                                                  lambda x: json_type(x) = 'VARCHAR'))
            THEN json_extract_string(tags_json, '$$[*]') ELSE []::VARCHAR[] END"""

CONTENT_TAGS_PARSE_SQL = f"""
SELECT content_id, tags, to_json(tags)::VARCHAR AS tags_json_out
FROM (SELECT content_id, {_TAGS_OF_JSON} AS tags FROM content)
"""

HASHTAGS_SQL = r"""
SELECT content_id, regexp_extract_all(COALESCE(description, ''), '#([^\s#]+)', 1) AS tags FROM content
"""


def contents_for_keys(content: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored contents whose (platform_type_id, external_content_id) appear in ``keys``.

    A semi join, so a key listed many times returns its contents once and
    the key list can be as large as the content table.
    """
    return content.join(keys.select("platform_type_id", "external_content_id"),
                        ["platform_type_id", "external_content_id"], "left_semi")


def account_content_ids(content: DataFrame, platform_account_id: int) -> DataFrame:
    """Content ids of one stored account (value equality on the account id)."""
    return content.filter(F.col("platform_account_id") == F.lit(platform_account_id)).select(
        "content_id")
