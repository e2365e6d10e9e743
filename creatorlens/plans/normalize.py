"""Normalising fetched API payloads into raw drop records.

Each payload row becomes a record with the drop's field names; counts,
durations and times are parsed with the rules of ``functions.parse`` and
nothing leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.parse import (
    is_blank,
    iso_duration_seconds,
    post_timestamp,
    round_half_up_int,
    safe_count,
)
from creatorlens.functions.text import hashtags, post_title, strip_hashtags
from creatorlens.operators.files import latest_per_key
from creatorlens.operators.topk import top_k
from creatorlens.plans.stored import UrlRules

DEFAULT_CATEGORY = "일반"  # default category name ("general")
THUMBNAIL_FALLBACK_PREFIX = "raw-data/youtube/content/video/thumb_yt_"
THUMBNAIL_CONTENT_TYPE = "image/jpeg"
STORED_KEY_PREFIX = "raw_data"
VIDEO_LIST_CAP = 20

# The comment stored for a video whose comments are turned off:
# id, author, text ("comments are disabled"), likes, published time, replies.
DISABLED_COMMENT = ("COMMENTS_DISABLED", "SYSTEM", "댓글이 비활성화되어 있습니다.", 0, "", 0)


def video_id(df: DataFrame) -> Column:
    """resource_id.video_id when resource_id is present, else the item id."""
    rid = F.col("snippet.resource_id")
    return F.when(rid.isNotNull(), rid["video_id"]).otherwise(F.col("id"))


def _with_video_id(video_payload: DataFrame) -> DataFrame:
    return video_payload.withColumn("_vid", video_id(video_payload)).filter(F.col("_vid").isNotNull())


def thumbnail_choice(video_payload: DataFrame) -> DataFrame:
    """Stored thumbnail of each fetched video: maxres, high, medium, default (never standard)."""
    v = _with_video_id(video_payload)
    th = F.col("snippet.thumbnails")
    pick = F.coalesce(th["maxres"], th["high"], th["medium"], th["default"])
    key = F.when(pick.isNull(), F.concat(F.lit(THUMBNAIL_FALLBACK_PREFIX), F.col("_vid"), F.lit(".jpg"))
                 ).otherwise(pick["url"])
    return v.select(F.col("_vid").alias("external_content_id"), "fetched_at",
                    key.alias("access_key"), pick["width"].alias("width"),
                    pick["height"].alias("height"),
                    F.lit(THUMBNAIL_CONTENT_TYPE).alias("content_type"),
                    F.coalesce(key.startswith(STORED_KEY_PREFIX), F.lit(False)).alias("is_stored"))


def channel_handle_columns() -> tuple[Column, Column]:
    """(handle, display_name) of a channel item."""
    h, cu, title = F.col("snippet.handle"), F.col("snippet.custom_url"), F.col("snippet.title")

    def at(x: Column) -> Column:
        return F.when(x.startswith("@"), x).otherwise(F.concat(F.lit("@"), x))

    handle = (F.when(~is_blank(h) & h.startswith("@"), h)
              .when(~is_blank(cu), at(cu))
              .when(title.isNotNull(), at(title)))
    display = F.when(~is_blank(cu), cu).otherwise(title)
    return handle, display


def channel_handle(channel_payload: DataFrame) -> DataFrame:
    handle, display = channel_handle_columns()
    return channel_payload.select("id", "fetched_at", handle.alias("handle"),
                                  display.alias("display_name"))


def normalize_channel(channel_payload: DataFrame, rules: UrlRules = UrlRules(),
                      category_name: str = DEFAULT_CATEGORY) -> DataFrame:
    """One raw account record per channel id from its latest fetch."""
    latest = top_k(channel_payload, ["id"],
                   [F.col("fetched_at").desc(), F.col("snippet.handle").asc_nulls_first(),
                    F.col("snippet.custom_url").asc_nulls_first(),
                    F.col("snippet.title").asc_nulls_first()], 1, "_r")
    handle, _ = channel_handle_columns()
    th = F.col("snippet.thumbnails")
    return latest.select(
        F.col("id").alias("external_account_id"), handle.alias("account_nickname"),
        F.lit(category_name).alias("category_name"),
        F.concat(F.lit(rules.channel_prefix), F.col("id")).alias("account_url"),
        safe_count(F.col("statistics.subscriber_count")).alias("followers_count"),
        safe_count(F.col("statistics.video_count")).alias("posts_count"),
        F.coalesce(th["high"]["url"], th["medium"]["url"], th["default"]["url"]).alias(
            "profile_access_key"))


def normalize_video(video_payload: DataFrame, channel_payload: DataFrame,
                    rules: UrlRules = UrlRules(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw content records from fetched video items (items without a video id dropped).

    ``keep`` names payload columns to carry along (for choosing among records).
    """
    v = _with_video_id(video_payload)
    handles = normalize_channel(channel_payload, rules).select(
        F.col("external_account_id").alias("_cid"), F.col("account_nickname"))
    v = v.join(handles, F.col("snippet.channel_id") == F.col("_cid"), "left")
    short = F.col("list_kind") == F.lit("short")
    ctype = F.when(short, F.lit("VIDEO_SHORT")).otherwise(F.lit("VIDEO_LONG"))
    url = F.when(short, F.concat(F.lit(rules.video_shorts_prefix), F.col("_vid"))).otherwise(
        F.concat(F.lit(rules.video_watch_prefix), F.col("_vid")))
    stats = F.col("statistics")

    def count(name: str) -> Column:
        return F.when(stats.isNotNull(), safe_count(stats[name]))

    th = F.col("snippet.thumbnails")
    pick = F.coalesce(th["maxres"], th["high"], th["medium"], th["default"])
    key = F.when(pick.isNull(), F.concat(F.lit(THUMBNAIL_FALLBACK_PREFIX), F.col("_vid"),
                                         F.lit(".jpg"))).otherwise(pick["url"])
    return v.select(
        F.col("_vid").alias("external_content_id"), "account_nickname",
        F.lit("YOUTUBE").alias("platform_type"), ctype.alias("content_type"),
        F.col("snippet.title").alias("title"), F.col("snippet.description").alias("description"),
        iso_duration_seconds(F.col("content_details.duration")).alias("duration_seconds"),
        url.alias("content_url"), F.col("snippet.published_at").alias("published_at"),
        hashtags(F.col("snippet.description")).alias("tags"),
        count("view_count").alias("views_count"), count("like_count").alias("likes_count"),
        count("comment_count").alias("comments_count"),
        key.alias("thumbnail_access_key"),
        F.lit(THUMBNAIL_CONTENT_TYPE).alias("thumbnail_content_type"), *keep)


def video_records(video_payload: DataFrame, channel_payload: DataFrame,
                  rules: UrlRules = UrlRules()) -> DataFrame:
    """One content record per video: from its detail item when one was fetched, else
    from its list item; the latest fetch wins among several.

    Detail items are fetched by video id (no playlist resource id); list
    items come from a channel's upload list.
    """
    detail = F.col("snippet.resource_id").isNull()
    rows = normalize_video(video_payload.withColumn("_detail", detail), channel_payload, rules,
                           keep=("_detail", "fetched_at", "id", "list_position"))
    best = top_k(rows, ["external_content_id"],
                 [F.col("_detail").desc(), F.col("fetched_at").desc(), F.col("id").desc(),
                  F.col("list_position").desc()], 1, "_r")
    return best.drop("_r", "_detail", "fetched_at", "id", "list_position")


def video_comment_documents(video_payload: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One comment document per fetched video, with the disabled-comments marker; ``keep`` names payload columns to carry along."""
    v = _with_video_id(video_payload)
    threads = F.filter(F.coalesce("comment_threads", F.array()),
                       lambda t: t.isNotNull() & t["snippet"].isNotNull()
                       & t["snippet"]["top_level_comment"]["snippet"].isNotNull())
    kept = F.transform(threads, lambda t: F.struct(
        t["id"].alias("external_comment_id"),
        t["snippet"]["top_level_comment"]["snippet"]["author_display_name"].alias("account_nickname"),
        t["snippet"]["top_level_comment"]["snippet"]["text_display"].alias("text"),
        F.coalesce(t["snippet"]["top_level_comment"]["snippet"]["like_count"], F.lit(0))
        .cast("bigint").alias("likes_count"),
        t["snippet"]["top_level_comment"]["snippet"]["published_at"].alias("published_at"),
        F.coalesce(t["snippet"]["total_reply_count"], F.lit(0)).cast("bigint").alias("reply_count")))
    c_id, author, text, likes, published, replies = DISABLED_COMMENT
    marker = F.array(F.struct(
        F.lit(c_id).alias("external_comment_id"), F.lit(author).alias("account_nickname"),
        F.lit(text).alias("text"), F.lit(likes).cast("bigint").alias("likes_count"),
        F.lit(published).alias("published_at"), F.lit(replies).cast("bigint").alias("reply_count")))
    status = F.col("comments_status")
    comments = (F.when(status == F.lit("ok"), kept)
                .when(status == F.lit("disabled"), marker)
                .otherwise(F.filter(marker, lambda c: F.lit(False))))
    return v.select(F.col("_vid").alias("external_content_id"), comments.alias("comments"), *keep).select(
        "external_content_id", F.size("comments").cast("bigint").alias("comments_count"), "comments", *keep)


def video_list_cap(video_payload: DataFrame, n: int = VIDEO_LIST_CAP) -> DataFrame:
    """Per channel, its long then short videos in list order, first ``n``."""
    v = _with_video_id(video_payload).filter(F.col("snippet.channel_id").isNotNull()).select(
        F.col("snippet.channel_id").alias("channel_id"), F.col("_vid").alias("external_content_id"),
        "list_kind", "list_position", "fetched_at")
    kind_order = F.when(F.col("list_kind") == F.lit("long"), 0).when(
        F.col("list_kind") == F.lit("short"), 1).otherwise(2)
    first = top_k(v, ["channel_id", "external_content_id"],
                  [F.col("fetched_at").asc(), kind_order.asc(), F.col("list_position").asc(),
                   F.col("list_kind").asc()], 1, "_r").drop("_r")
    ranked = top_k(first, ["channel_id"],
                   [kind_order.asc(), F.col("list_position").asc(),
                    F.col("external_content_id").asc()], n, "list_rank")
    return ranked.select("channel_id", "list_rank", "external_content_id", "list_kind")


def clean_caption(post_payload: DataFrame) -> Column:
    return strip_hashtags(F.col("caption"), F.col("hashtags"))


def strip_post_hashtags(post_payload: DataFrame) -> DataFrame:
    return post_payload.select("id", "fetched_at", clean_caption(post_payload).alias("clean_caption"))


def post_titles(post_payload: DataFrame) -> DataFrame:
    return post_payload.select("id", "fetched_at", post_title(clean_caption(post_payload)).alias("title"))


def normalize_post(post_payload: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Content records from fetched photo-platform posts; ``keep`` names payload columns to carry along."""
    desc = clean_caption(post_payload)
    vv, vp = F.col("video_view_count"), F.col("video_play_count")
    views = F.when(vv.isNull() | (vv == 0), F.coalesce(vp, F.lit(0))).otherwise(vv)
    return post_payload.select(
        F.col("id").alias("external_content_id"), F.col("owner_username").alias("account_nickname"),
        F.lit("INSTAGRAM").alias("platform_type"),
        F.when(F.col("type") == F.lit("Sidecar"), F.lit("POST")).otherwise(F.lit("VIDEO_SHORT"))
        .alias("content_type"),
        post_title(desc).alias("title"), desc.alias("description"),
        round_half_up_int(F.col("video_duration")).alias("duration_seconds"),
        F.col("url").alias("content_url"), post_timestamp(F.col("timestamp")).alias("published_at"),
        F.coalesce("hashtags", F.array().cast("array<string>")).alias("tags"),
        views.cast("bigint").alias("views_count"),
        F.coalesce("likes_count", F.lit(0)).cast("bigint").alias("likes_count"),
        F.coalesce("comments_count", F.lit(0)).cast("bigint").alias("comments_count"), *keep)


def normalize_comments(comment_payload: DataFrame, content: DataFrame) -> DataFrame:
    """One comment document per request (content_id, fetched_at) with kept items.

    Error items and items without author or id are skipped; likes are
    clamped at 0.  Requests with nothing kept produce no document.
    """
    ok = (F.col("error").isNull() & F.col("request_error_messages").isNull()
          & ~is_empty(F.col("owner_username")) & ~is_empty(F.col("id")))
    items = comment_payload.filter(ok).select(
        "content_id", "fetched_at",
        F.struct(F.col("id").alias("external_comment_id"),
                 F.col("owner_username").alias("account_nickname"), F.col("text"),
                 F.greatest(F.coalesce("likes_count", F.lit(0)), F.lit(0)).cast("int").alias("likes_count"),
                 F.col("timestamp").alias("published_at")).alias("c"))
    docs = items.groupBy("content_id", "fetched_at").agg(F.collect_list("c").alias("_c"))
    docs = docs.select("content_id", F.col("fetched_at").alias("crawled_at"),
                       F.sort_array("_c").alias("comments"))
    info = content.groupBy("content_id").agg(F.min("platform_account_id").alias("platform_account_id"),
                                             F.min("content_url").alias("content_url"))
    return docs.join(info, "content_id", "left").select(
        "content_id", "platform_account_id", "content_url",
        F.size("comments").cast("int").alias("comments_count"),
        F.transform("comments", lambda c: F.struct(
            c["account_nickname"].alias("account_nickname"),
            c["external_comment_id"].alias("external_comment_id"), c["text"].alias("text"),
            c["likes_count"].alias("likes_count"), c["published_at"].alias("published_at")))
        .alias("comments"), "crawled_at")


def is_empty(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def duration_texts(video_payload: DataFrame) -> DataFrame:
    """Every distinct duration text with its seconds."""
    d = video_payload.select(F.col("content_details.duration").alias("duration_text")).distinct()
    return d.select("duration_text", iso_duration_seconds(F.col("duration_text")).alias("seconds"))


def count_texts(video_payload: DataFrame) -> DataFrame:
    """Every distinct statistics count text with its value."""
    s = F.col("statistics")
    texts = video_payload.select(F.explode(F.array(s["view_count"], s["like_count"],
                                                   s["comment_count"])).alias("count_text"))
    return texts.distinct().select("count_text", safe_count(F.col("count_text")).alias("value"))


# ---------------------------------------------------------------- reference SQL

ISO_DURATION_SECONDS_SQL = r"""
WITH d AS (SELECT DISTINCT content_details.duration AS duration_text FROM video_payload),
p AS (SELECT duration_text,
        regexp_matches(duration_text, '^([+-]?)P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.(\d+))?S)?)?$$')
          AND NOT regexp_matches(duration_text, 'T$$') AND NOT regexp_matches(duration_text, '^[+-]?P$$') AS ok,
        regexp_extract(duration_text, '^([+-]?)P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.(\d+))?S)?)?$$',
                       ['sign', 'd', 'h', 'm', 's']) AS g FROM d)
SELECT duration_text, CASE WHEN ok THEN TRY_CAST(
  (CASE WHEN g.sign = '-' THEN -1 ELSE 1 END) *
  (COALESCE(TRY_CAST(NULLIF(g.d, '') AS HUGEINT), 0) * 86400 + COALESCE(TRY_CAST(NULLIF(g.h, '') AS HUGEINT), 0) * 3600
   + COALESCE(TRY_CAST(NULLIF(g.m, '') AS HUGEINT), 0) * 60 + COALESCE(TRY_CAST(NULLIF(g.s, '') AS HUGEINT), 0))
  AS INTEGER) END AS seconds FROM p
"""

SAFE_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT unnest([statistics.view_count, statistics.like_count,
                                   statistics.comment_count]) AS count_text FROM video_payload)
SELECT count_text, CASE WHEN regexp_matches(count_text, '^[+-]?[0-9]+$$')
                        THEN COALESCE(TRY_CAST(count_text AS BIGINT), 0) ELSE 0 END AS value FROM t
"""

THUMBNAIL_CHOICE_SQL = """
WITH v AS (SELECT *, CASE WHEN snippet.resource_id IS NOT NULL THEN snippet.resource_id.video_id ELSE id END AS vid,
                  COALESCE(snippet.thumbnails.maxres, snippet.thumbnails.high, snippet.thumbnails.medium,
                           snippet.thumbnails."default") AS pick FROM video_payload),
k AS (SELECT *, CASE WHEN pick IS NULL THEN 'raw-data/youtube/content/video/thumb_yt_' || vid || '.jpg'
                     ELSE pick.url END AS access_key FROM v WHERE vid IS NOT NULL)
SELECT vid AS external_content_id, fetched_at, access_key, pick.width AS width, pick.height AS height,
       'image/jpeg' AS content_type, COALESCE(starts_with(access_key, 'raw_data'), FALSE) AS is_stored FROM k
"""

CHANNEL_HANDLE_SQL = r"""
SELECT id, fetched_at,
  CASE WHEN snippet.handle IS NOT NULL AND NOT regexp_matches(snippet.handle, '^\s*$$')
            AND starts_with(snippet.handle, '@') THEN snippet.handle
       WHEN snippet.custom_url IS NOT NULL AND NOT regexp_matches(snippet.custom_url, '^\s*$$') THEN
            CASE WHEN starts_with(snippet.custom_url, '@') THEN snippet.custom_url ELSE '@' || snippet.custom_url END
       WHEN snippet.title IS NOT NULL THEN
            CASE WHEN starts_with(snippet.title, '@') THEN snippet.title ELSE '@' || snippet.title END
  END AS handle,
  CASE WHEN snippet.custom_url IS NOT NULL AND NOT regexp_matches(snippet.custom_url, '^\s*$$')
       THEN snippet.custom_url ELSE snippet.title END AS display_name
FROM channel_payload
"""

VIDEO_LIST_CAP_SQL = """
WITH v AS (SELECT snippet.channel_id AS channel_id,
                  CASE WHEN snippet.resource_id IS NOT NULL THEN snippet.resource_id.video_id ELSE id END AS vid,
                  list_kind, list_position, fetched_at,
                  CASE list_kind WHEN 'long' THEN 0 WHEN 'short' THEN 1 ELSE 2 END AS ko
           FROM video_payload),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, vid
        ORDER BY fetched_at, ko, list_position, list_kind) AS rn FROM v
        WHERE vid IS NOT NULL AND channel_id IS NOT NULL) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ko, list_position, vid) AS list_rank FROM f)
SELECT channel_id, CAST(list_rank AS INTEGER) AS list_rank, vid AS external_content_id, list_kind
FROM r WHERE list_rank <= $n
"""


def normalize_profile(profile_payload: DataFrame, platform_account: DataFrame,
                      category_type: DataFrame) -> DataFrame:
    """Raw account records of fetched photo-platform profiles, from the latest fetch of each.

    A blank user name falls back to the external account id; missing counts
    read as 0; the category is that of the stored account (the live one before
    a deleted one, then the newest), else the default category.
    """
    latest = latest_per_key(profile_payload, ["id"], ["fetched_at"],
                            ["username", "url", "followers_count", "posts_count", "profile_pic_url"])
    stored = latest_per_key(
        platform_account.filter((F.col("platform_type_id") == "INSTAGRAM") & F.col("category_type_id").isNotNull())
        .withColumn("_live", ~F.col("is_deleted")),
        ["external_account_id"], ["_live", "platform_account_id"], ["category_type_id"])
    named = stored.join(category_type, "category_type_id").select(
        F.col("external_account_id").alias("id"), "category_type_name")
    name = F.col("username")
    return latest.join(named, "id", "left").select(
        F.col("id").alias("external_account_id"),
        F.when(name.isNull() | (F.trim(name) == ""), F.col("id")).otherwise(name).alias("account_nickname"),
        F.coalesce("category_type_name", F.lit(DEFAULT_CATEGORY)).alias("category_name"),
        F.col("url").alias("account_url"), F.coalesce("followers_count", F.lit(0)).alias("followers_count"),
        F.coalesce("posts_count", F.lit(0)).alias("posts_count"),
        F.col("profile_pic_url").alias("profile_access_key"), F.col("fetched_at").alias("crawled_at"))


# ---------------------------------------------------------------- reference SQL (continued)

NORMALIZE_CHANNEL_SQL = r"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
             snippet.handle ASC NULLS FIRST, snippet.custom_url ASC NULLS FIRST,
             snippet.title ASC NULLS FIRST) AS rn FROM channel_payload) WHERE rn = 1),
h AS (SELECT *, CASE WHEN snippet.handle IS NOT NULL AND NOT regexp_matches(snippet.handle, '^\s*$$')
                          AND starts_with(snippet.handle, '@') THEN snippet.handle
                     WHEN snippet.custom_url IS NOT NULL AND NOT regexp_matches(snippet.custom_url, '^\s*$$') THEN
                          CASE WHEN starts_with(snippet.custom_url, '@') THEN snippet.custom_url
                               ELSE '@' || snippet.custom_url END
                     WHEN snippet.title IS NOT NULL THEN
                          CASE WHEN starts_with(snippet.title, '@') THEN snippet.title ELSE '@' || snippet.title END
                END AS handle FROM l)
SELECT id AS external_account_id, handle AS account_nickname, $category AS category_name,
       $channel_prefix || id AS account_url,
       CASE WHEN regexp_matches(statistics.subscriber_count, '^[+-]?[0-9]+$$')
            THEN COALESCE(TRY_CAST(statistics.subscriber_count AS BIGINT), 0) ELSE 0 END AS followers_count,
       CASE WHEN regexp_matches(statistics.video_count, '^[+-]?[0-9]+$$')
            THEN COALESCE(TRY_CAST(statistics.video_count AS BIGINT), 0) ELSE 0 END AS posts_count,
       COALESCE(snippet.thumbnails.high.url, snippet.thumbnails.medium.url, snippet.thumbnails."default".url)
         AS profile_access_key
FROM h
"""

NORMALIZE_COMMENTS_SQL = """
WITH k AS (SELECT * FROM comment_payload
           WHERE error IS NULL AND request_error_messages IS NULL
             AND owner_username IS NOT NULL AND owner_username <> '' AND id IS NOT NULL AND id <> ''),
d AS (SELECT content_id, fetched_at AS crawled_at,
             list({'account_nickname': owner_username, 'external_comment_id': id, 'text': text,
                   'likes_count': greatest(COALESCE(likes_count, 0), 0), 'published_at': timestamp}
                  ORDER BY id, owner_username, text, likes_count, timestamp) AS comments
      FROM k GROUP BY content_id, fetched_at),
c AS (SELECT content_id, MIN(platform_account_id) AS platform_account_id, MIN(content_url) AS content_url
      FROM content GROUP BY content_id)
SELECT d.content_id, c.platform_account_id, c.content_url, CAST(len(d.comments) AS INTEGER) AS comments_count,
       d.comments, d.crawled_at
FROM d LEFT JOIN c USING (content_id)
"""

VIDEO_COMMENT_DOCUMENTS_SQL = """
WITH v AS (SELECT *, CASE WHEN snippet.resource_id IS NOT NULL THEN snippet.resource_id.video_id ELSE id END AS vid
           FROM video_payload),
d AS (SELECT vid,
        CASE WHEN comments_status = 'ok' THEN
               list_transform(list_filter(COALESCE(comment_threads, []),
                   lambda t: t IS NOT NULL AND t.snippet IS NOT NULL
                             AND t.snippet.top_level_comment.snippet IS NOT NULL),
                 lambda t: {'external_comment_id': t.id,
                            'account_nickname': t.snippet.top_level_comment.snippet.author_display_name,
                            'text': t.snippet.top_level_comment.snippet.text_display,
                            'likes_count': COALESCE(t.snippet.top_level_comment.snippet.like_count, 0)::BIGINT,
                            'published_at': t.snippet.top_level_comment.snippet.published_at,
                            'reply_count': COALESCE(t.snippet.total_reply_count, 0)::BIGINT})
             WHEN comments_status = 'disabled' THEN
               [{'external_comment_id': 'COMMENTS_DISABLED', 'account_nickname': 'SYSTEM',
                 'text': '댓글이 비활성화되어 있습니다.', 'likes_count': 0::BIGINT, 'published_at': '',
                 'reply_count': 0::BIGINT}]
             ELSE [] END AS comments
      FROM v WHERE vid IS NOT NULL)
SELECT vid AS external_content_id, len(comments)::BIGINT AS comments_count, comments FROM d
"""

NORMALIZE_VIDEO_SQL = r"""
WITH v AS (SELECT *, CASE WHEN snippet.resource_id IS NOT NULL THEN snippet.resource_id.video_id ELSE id END AS vid,
                  snippet.resource_id IS NULL AS is_detail,
                  COALESCE(snippet.thumbnails.maxres, snippet.thumbnails.high, snippet.thumbnails.medium,
                           snippet.thumbnails."default") AS pick
           FROM video_payload),
ch AS ($channels_raw),
d AS (SELECT duration_text, seconds FROM ($durations_raw))
SELECT v.vid AS external_content_id, ch.account_nickname, 'YOUTUBE' AS platform_type,
       CASE WHEN list_kind = 'short' THEN 'VIDEO_SHORT' ELSE 'VIDEO_LONG' END AS content_type,
       snippet.title AS title, snippet.description AS description, d.seconds AS duration_seconds,
       CASE WHEN list_kind = 'short' THEN $shorts || v.vid ELSE $watch || v.vid END AS content_url,
       snippet.published_at AS published_at,
       regexp_extract_all(COALESCE(snippet.description, ''), '#([^\s#]+)', 1) AS tags,
       CASE WHEN statistics IS NULL THEN NULL WHEN regexp_matches(statistics.view_count, '^[+-]?[0-9]+$$')
            THEN COALESCE(TRY_CAST(statistics.view_count AS BIGINT), 0) ELSE 0 END AS views_count,
       CASE WHEN statistics IS NULL THEN NULL WHEN regexp_matches(statistics.like_count, '^[+-]?[0-9]+$$')
            THEN COALESCE(TRY_CAST(statistics.like_count AS BIGINT), 0) ELSE 0 END AS likes_count,
       CASE WHEN statistics IS NULL THEN NULL WHEN regexp_matches(statistics.comment_count, '^[+-]?[0-9]+$$')
            THEN COALESCE(TRY_CAST(statistics.comment_count AS BIGINT), 0) ELSE 0 END AS comments_count,
       CASE WHEN pick IS NULL THEN 'raw-data/youtube/content/video/thumb_yt_' || v.vid || '.jpg' ELSE pick.url END
         AS thumbnail_access_key,
       'image/jpeg' AS thumbnail_content_type $keep_raw
FROM v LEFT JOIN ch ON ch.external_account_id = v.snippet.channel_id
LEFT JOIN d ON d.duration_text IS NOT DISTINCT FROM v.content_details.duration
WHERE v.vid IS NOT NULL
"""

VIDEO_RECORDS_SQL = """
SELECT * EXCLUDE (is_detail, fetched_at, id, list_position, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY external_content_id
                               ORDER BY is_detail DESC, fetched_at DESC, id DESC, list_position DESC) AS rn
  FROM ($records_raw)) WHERE rn = 1
"""
