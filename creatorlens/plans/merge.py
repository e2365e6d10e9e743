"""Merging crawled records into the stored tables.

Plain parquet has no MERGE, so a merge is a keyed join of the incoming
records with the stored rows that produces the whole next version of the
table; the caller writes it to a new location (or overwrites the touched
partitions), never over the files it was read from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.parse import local_timestamp
from creatorlens.functions.text import tag_list_json
from creatorlens.operators.files import _as_date, latest_per_key, scope
from creatorlens.operators.ids import with_sequential_ids
from creatorlens.operators.resolve import platform_type, resolved_accounts

CONTENT_COLUMNS = [
    "content_id", "platform_account_id", "platform_type_id", "content_type_id",
    "external_content_id", "title", "description", "duration_seconds", "content_url",
    "published_at", "tags_json", "total_views", "total_likes", "total_comments", "snapshot_date",
]
STORED_EXTRA = ["thumbnail_id", "created_at", "updated_at"]
INCOMING_VALUES = ["platform", "account_nickname", "content_type", "title", "description",
                   "duration_seconds", "content_url", "published_at", "tags", "views_count",
                   "likes_count", "comments_count", "dt", "thumbnail_info"]

# Publish time of a raw record: local time, optional milliseconds, then Z.
PUBLISHED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z\z"


def published_ts(text: Column) -> Column:
    return local_timestamp(text, PUBLISHED_PATTERN)


def latest_incoming(raw_content: DataFrame, day=None,
                    order: tuple[str, ...] = ("crawled_at", "source_file")) -> DataFrame:
    """Latest record per (platform type, external id) among raw rows of ``day``."""
    rows = scope(raw_content, None, day).filter(F.col("external_content_id").isNotNull())
    rows = rows.withColumn("platform_type_id", platform_type(F.col("platform")))
    return latest_per_key(rows, ["platform_type_id", "external_content_id"], list(order),
                          INCOMING_VALUES)


def merge_content(content: DataFrame, incoming: DataFrame, platform_account: DataFrame,
                  next_id: int) -> tuple[DataFrame, DataFrame]:
    """Apply incoming records to the stored content table.

    ``incoming`` has one record per (platform_type_id, external_content_id)
    (see ``latest_incoming``) and a ``dt`` that becomes snapshot_date.
    Stored rows of a key are updated per platform: the video platform takes
    title, description, tags and totals (null as 0); the photo platform takes
    only totals (null or negative as 0).  Unknown keys whose nickname
    resolves are inserted with ids from ``next_id`` on; records that already
    carry a ``platform_account_id`` keep it.  A ``thumbnail_id`` that records
    carry is stored with new contents and, where not null, with those of the
    video platform.  Returns
    (merged table, quarantined records whose nickname does not resolve).
    """
    inc = incoming.select(*[F.col(c).alias(f"i_{c}") for c in incoming.columns])
    stored = content.select(*CONTENT_COLUMNS, *[c for c in STORED_EXTRA if c in content.columns])
    keys = ((F.col("platform_type_id") == F.col("i_platform_type_id"))
            & (F.col("external_content_id") == F.col("i_external_content_id")))
    matched = stored.join(inc, keys, "left")
    hit = F.col("i_external_content_id").isNotNull()
    video = hit & (F.col("platform_type_id") == F.lit("YOUTUBE"))
    photo = hit & (F.col("platform_type_id") == F.lit("INSTAGRAM"))

    def total(name: str, raw: str) -> Column:
        v = F.coalesce(F.col(f"i_{raw}"), F.lit(0))
        return (F.when(video, v).when(photo, F.greatest(v, F.lit(0)))
                .otherwise(F.col(name)).cast("bigint").alias(name))

    now = F.localtimestamp()
    kept = {c: F.col(c) for c in STORED_EXTRA if c in content.columns}
    if "updated_at" in kept:
        kept["updated_at"] = F.when(hit, now).otherwise(F.col("updated_at"))
    if "thumbnail_id" in kept and "thumbnail_id" in incoming.columns:
        kept["thumbnail_id"] = F.when(video, F.coalesce("i_thumbnail_id", "thumbnail_id")).otherwise(F.col("thumbnail_id"))
    updated = matched.select(
        "content_id", "platform_account_id", "platform_type_id", "content_type_id",
        "external_content_id",
        F.when(video, F.col("i_title")).otherwise(F.col("title")).alias("title"),
        F.when(video, F.col("i_description")).otherwise(F.col("description")).alias("description"),
        "duration_seconds", "content_url", "published_at",
        F.when(video, tag_list_json(F.col("i_tags"))).otherwise(F.col("tags_json")).alias("tags_json"),
        total("total_views", "views_count"), total("total_likes", "likes_count"),
        total("total_comments", "comments_count"),
        F.when(hit, F.col("i_dt")).otherwise(F.col("snapshot_date")).alias("snapshot_date"),
        *[value.alias(name) for name, value in kept.items()])

    known = stored.select(F.col("platform_type_id").alias("_p"),
                          F.col("external_content_id").alias("_e")).distinct()
    new = incoming.join(known, (F.col("platform_type_id") == F.col("_p"))
                        & (F.col("external_content_id") == F.col("_e")), "left_anti")
    if "platform_account_id" not in incoming.columns:
        acc = resolved_accounts(platform_account).select(
            F.col("platform_type_id").alias("_p"), F.col("account_nickname").alias("_n"),
            "platform_account_id")
        new = new.join(acc, (F.col("platform_type_id") == F.col("_p"))
                       & (F.col("account_nickname") == F.col("_n")), "left").drop("_p", "_n")
    parsed = dict(incoming.dtypes)["published_at"] == "timestamp_ntz"
    quarantine = new.filter(F.col("platform_account_id").isNull())
    inserts = new.filter(F.col("platform_account_id").isNotNull()).select(
        "platform_account_id", "platform_type_id", F.col("content_type").alias("content_type_id"),
        "external_content_id", "title", "description", "duration_seconds", "content_url",
        (F.col("published_at") if parsed else published_ts(F.col("published_at"))).alias("published_at"),
        tag_list_json(F.col("tags")).alias("tags_json"),
        F.coalesce("views_count", F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce("likes_count", F.lit(0)).cast("bigint").alias("total_likes"),
        F.coalesce("comments_count", F.lit(0)).cast("bigint").alias("total_comments"),
        F.col("dt").alias("snapshot_date"),
        (F.col("thumbnail_id") if "thumbnail_id" in incoming.columns else F.lit(None)).cast("bigint").alias("thumbnail_id"))
    inserts = with_sequential_ids(inserts, next_id, "content_id")
    extra = {"thumbnail_id": F.col("thumbnail_id"), "created_at": now, "updated_at": now}
    inserts = inserts.select(*CONTENT_COLUMNS, *[extra[c].alias(c) for c in STORED_EXTRA
                                                 if c in content.columns])
    return updated.unionByName(inserts), quarantine


def next_content_id(content: DataFrame) -> int:
    """One past the largest stored content id (a single scalar)."""
    row = content.agg(F.max("content_id").alias("m")).first()
    return (row["m"] or 0) + 1


def content_patch(content: DataFrame, raw_content: DataFrame, day) -> DataFrame:
    """Stored contents whose description differs (null-safe) from the day's latest record."""
    inc = latest_incoming(raw_content, _as_date(day)).select(
        F.col("platform_type_id").alias("_p"), F.col("external_content_id").alias("_e"),
        F.col("description").alias("new_description"))
    joined = content.join(inc, (F.col("platform_type_id") == F.col("_p"))
                          & (F.col("external_content_id") == F.col("_e")))
    return joined.filter(~F.col("description").eqNullSafe(F.col("new_description"))).select(
        "content_id", F.col("description").alias("old_description"), "new_description")


def apply_content_patch(content: DataFrame, patch: DataFrame) -> DataFrame:
    """``content`` with the new descriptions of the rows that ``patch`` (see ``content_patch``) lists."""
    new = patch.select("content_id", "new_description", F.lit(True).alias("_listed"))
    joined = content.join(new, "content_id", "left")
    changed = {"description": F.when(F.col("_listed"), F.col("new_description")).otherwise(F.col("description"))}
    if "updated_at" in content.columns:
        changed["updated_at"] = F.when(F.col("_listed"), F.localtimestamp()).otherwise(F.col("updated_at"))
    return joined.withColumns(changed).select(*content.columns)


def account_images(platform_account: DataFrame, raw_account: DataFrame) -> DataFrame:
    """``platform_account_id, access_key, content_type`` of accounts that get their latest crawled profile image.

    Accounts of the video platform always take it, those of the photo platform only
    while they have none.
    """
    image = F.col("profile_image_info")
    files = raw_account.filter(image["access_key"].isNotNull()).select(
        platform_type(F.col("platform")).alias("platform_type_id"), "external_account_id",
        "crawled_at", "source_file", image["access_key"].alias("access_key"), image["content_type"].alias("content_type"))
    latest = latest_per_key(files, ["platform_type_id", "external_account_id"],
                            ["crawled_at", "source_file"], ["access_key", "content_type"])
    rows = platform_account.join(latest, ["platform_type_id", "external_account_id"])
    wanted = ((F.col("platform_type_id") == F.lit("YOUTUBE"))
              | ((F.col("platform_type_id") == F.lit("INSTAGRAM"))
                 & F.col("account_profile_image_id").isNull()))
    return rows.filter(wanted).select("platform_account_id", "access_key", "content_type")


CONTENT_PATCH_SQL = """
WITH inc AS (SELECT * FROM (
  SELECT upper(platform) AS p, external_content_id AS e, description,
         row_number() OVER (PARTITION BY upper(platform), external_content_id
                            ORDER BY crawled_at DESC, source_file DESC) AS rn
  FROM raw_content WHERE dt = $day AND external_content_id IS NOT NULL) WHERE rn = 1)
SELECT c.content_id, c.description AS old_description, i.description AS new_description
FROM content c JOIN inc i ON i.p = c.platform_type_id AND i.e = c.external_content_id
WHERE c.description IS DISTINCT FROM i.description
"""

ACCOUNT_IMAGE_PATCH_SQL = """
WITH f AS (SELECT * FROM (
  SELECT upper(platform) AS platform_type_id, external_account_id, profile_image_info.access_key AS access_key,
         row_number() OVER (PARTITION BY upper(platform), external_account_id
                            ORDER BY crawled_at DESC, source_file DESC) AS rn
  FROM raw_account WHERE profile_image_info.access_key IS NOT NULL) WHERE rn = 1)
SELECT p.platform_account_id, f.access_key FROM platform_account p
JOIN f USING (platform_type_id, external_account_id)
WHERE p.platform_type_id = 'YOUTUBE' OR (p.platform_type_id = 'INSTAGRAM' AND p.account_profile_image_id IS NULL)
"""


ACCOUNT_REQUEST_COLUMNS = ["account_connection_request_id", "influencer_id", "platform_type_id", "external_account_id",
                           "account_nickname", "account_url", "category_type_id",
                           "account_profile_image_id", "requested_at"]
PLATFORM_TYPES = ["YOUTUBE", "INSTAGRAM"]


def merge_account_requests(platform_account: DataFrame, influencer: DataFrame, requests: DataFrame,
                           next_id: int) -> tuple[DataFrame, DataFrame]:
    """Register account-connection requests against the stored accounts.

    Requests are keyed by (influencer_id, external_account_id); the earliest
    request of a key counts (ties: the smallest request id) and later ones are
    duplicates.  A request for an unknown platform, or of an influencer that
    is missing or deleted, is rejected.  When the influencer
    already has an active row for the external account, the request is
    skipped.  Else, when it has a deleted row, the newest such row is
    restored: it takes the request's platform, nickname, url and category,
    keeps its created_at and deleted_at, keeps its image unless the request
    brings one, and loses its summary text.  Otherwise a new row is
    inserted (a missing url stored as '').  Returns (next version of the
    table, one outcome row per request).
    """
    key = ["influencer_id", "external_account_id"]
    ordered = F.struct(F.col("requested_at"), *[F.col(c) for c in ACCOUNT_REQUEST_COLUMNS
                                                if c != "requested_at"])
    known = requests.filter(F.col("platform_type_id").isin(PLATFORM_TYPES))
    first = (known.groupBy(*key).agg(F.min(ordered).alias("_r"))
             .select(*[F.col(f"_r.{c}").alias(c) for c in ACCOUNT_REQUEST_COLUMNS]))
    live = influencer.filter(F.col("is_deleted") == F.lit(False)).select("influencer_id").distinct()
    state = platform_account.groupBy(*key).agg(
        F.max(F.when(F.col("is_deleted") == F.lit(False), F.lit(1))).alias("_active"),
        F.max(F.when(F.col("is_deleted"), F.col("platform_account_id"))).alias("_restore_id"))
    req = (first.join(live.withColumn("_live", F.lit(True)), "influencer_id", "left")
           .join(state, key, "left"))
    outcome = (F.when(F.col("_live").isNull(), F.lit("rejected"))
               .when(F.col("_active").isNotNull(), F.lit("skipped"))
               .when(F.col("_restore_id").isNotNull(), F.lit("restored"))
               .otherwise(F.lit("inserted")))
    req = req.withColumn("outcome", outcome)

    now = F.localtimestamp()
    restore = req.filter(F.col("outcome") == F.lit("restored")).select(
        F.col("_restore_id").alias("platform_account_id"),
        *[F.col(c).alias(f"r_{c}") for c in ("platform_type_id", "account_nickname", "account_url",
                                              "category_type_id", "account_profile_image_id")])
    base = platform_account.join(restore, "platform_account_id", "left")
    hit = F.col("r_platform_type_id").isNotNull()
    table = base.select(
        "platform_account_id", "influencer_id",
        F.when(hit, F.col("r_platform_type_id")).otherwise(F.col("platform_type_id")).alias("platform_type_id"),
        "external_account_id",
        F.when(hit, F.col("r_account_nickname")).otherwise(F.col("account_nickname")).alias("account_nickname"),
        F.when(hit, F.coalesce(F.col("r_account_url"), F.lit(""))).otherwise(F.col("account_url"))
        .alias("account_url"),
        F.when(hit, F.coalesce(F.col("r_account_profile_image_id"), F.col("account_profile_image_id")))
        .otherwise(F.col("account_profile_image_id")).alias("account_profile_image_id"),
        F.when(hit, F.col("r_category_type_id")).otherwise(F.col("category_type_id")).alias("category_type_id"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("summary_text")).alias("summary_text"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_deleted")).alias("is_deleted"),
        "deleted_at", "created_at",
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"))
    inserts = req.filter(F.col("outcome") == F.lit("inserted")).select(
        "influencer_id", "platform_type_id", "external_account_id", "account_nickname",
        F.coalesce(F.col("account_url"), F.lit("")).alias("account_url"),
        "account_profile_image_id", "category_type_id",
        F.lit(None).cast("string").alias("summary_text"), F.lit(False).alias("is_deleted"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"), now.alias("created_at"),
        now.alias("updated_at"))
    inserts = with_sequential_ids(inserts, next_id, "platform_account_id")
    merged = table.unionByName(inserts.select(*table.columns))
    other = F.when(F.col("platform_type_id").isin(PLATFORM_TYPES), F.lit("duplicate")).otherwise(F.lit("rejected"))
    outcomes = requests.join(req.select("account_connection_request_id", "outcome"),
                             "account_connection_request_id", "left").select(
        *ACCOUNT_REQUEST_COLUMNS, F.coalesce(F.col("outcome"), other).alias("outcome"))
    return merged, outcomes
