"""The file register: every crawled image has one id, which contents and accounts refer to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators.files import latest_per_key
from creatorlens.operators.resolve import platform_type
from creatorlens.plans import merge
from creatorlens.sinks.registry import IdRegistry
from creatorlens.sinks.versions import VersionedTable

DEFAULT_IMAGE_TYPE = "image/jpeg"
IMAGE_COLUMNS = {"content": "thumbnail_id", "platform_account": "account_profile_image_id", "influencer": "profile_image_id"}


def crawled_images(raw_content: DataFrame, raw_account: DataFrame) -> DataFrame:
    """``access_key`` of every crawled image, once."""
    return (raw_content.select("thumbnail_info.access_key").union(raw_account.select("profile_image_info.access_key"))
            .where("access_key is not null").distinct())


def last_stored_image(content: DataFrame, platform_account: DataFrame, influencer: DataFrame) -> int:
    """The largest image id in use; new ones start above it."""
    tables = zip((content, platform_account, influencer), IMAGE_COLUMNS.values())
    largest = reduce(DataFrame.union, [table.agg(F.max(column).alias("id")) for table, column in tables])
    return largest.agg(F.max("id")).first()[0] or 0


def file_registry(spark: SparkSession, root: str) -> IdRegistry:
    """The file ids of all images registered under ``root``, by ``access_key``."""
    return IdRegistry(spark, f"{root}/image_file", ["access_key"], "file_id")


def content_images(content: DataFrame, raw_content: DataFrame) -> DataFrame:
    """``owner_id, access_key, content_type`` of the stored contents that get an image.

    It is that of the content's last file with one.  Videos always take it, photo posts
    only while they have none.
    """
    files = raw_content.where("external_content_id is not null and thumbnail_info.access_key is not null").select(
        platform_type(F.col("platform")).alias("platform_type_id"), "external_content_id", "dt", "crawled_at", "source_file",
        F.col("thumbnail_info.access_key").alias("access_key"), F.col("thumbnail_info.content_type").alias("content_type"))
    latest = latest_per_key(files, ["platform_type_id", "external_content_id"], ["dt", "crawled_at", "source_file"],
                            ["access_key", "content_type"])
    wanted = (F.col("platform_type_id") == "YOUTUBE") | ((F.col("platform_type_id") == "INSTAGRAM") & F.col("thumbnail_id").isNull())
    return (content.where(wanted).select("content_id", "platform_type_id", "external_content_id")
            .join(latest, ["platform_type_id", "external_content_id"])
            .select(F.col("content_id").alias("owner_id"), "access_key", "content_type"))


def image_owners(content: DataFrame, platform_account: DataFrame, raw_content: DataFrame, raw_account: DataFrame) -> DataFrame:
    """Stored contents and accounts that get an image: ``owner_kind, owner_id, access_key, content_type``."""
    accounts = merge.account_images(platform_account, raw_account).withColumnRenamed("platform_account_id", "owner_id")
    both = (content_images(content, raw_content).withColumn("owner_kind", F.lit("content"))
            .unionByName(accounts.withColumn("owner_kind", F.lit("account"))))
    return both.select("owner_kind", "owner_id", "access_key", F.coalesce("content_type", F.lit(DEFAULT_IMAGE_TYPE)).alias("content_type"))


def with_images(table: DataFrame, key: str, column: str, images: DataFrame) -> DataFrame:
    """``table`` with ``column`` set to the file id of the rows that ``images`` (``owner_id, file_id``) lists."""
    new = images.select(F.col("owner_id").alias(key), F.col("file_id").cast(table.schema[column].dataType).alias("_file")).dropDuplicates([key])
    return (table.join(new, key, "left").withColumn(column, F.coalesce("_file", column)).select(*table.columns))


def image_register(tables, root: str) -> DataFrame:
    """Register all crawled images under ``root`` and set them in the stored contents and accounts.

    Works on the newest versions under ``root`` where there are any.  A key keeps its
    file id in later runs, and a run without new files writes the same tables again.
    Returns the contents and accounts that got an image.
    """
    spark = tables.spark
    stored = {name: VersionedTable(spark, f"{root}/{name}") for name in ("content", "platform_account")}
    content = stored["content"].read() or tables.content
    accounts = stored["platform_account"].read() or tables.platform_account
    files = file_registry(spark, root).register(crawled_images(tables.raw_content, tables.raw_account),
                                                last_stored_image(content, accounts, tables.influencer))
    owners = image_owners(content, accounts, tables.raw_content, tables.raw_account).join(files, "access_key")
    owners.select("owner_kind", "owner_id", "access_key", "content_type", "file_id").write.mode("overwrite").parquet(f"{root}/image_owner")
    found = spark.read.parquet(f"{root}/image_owner")
    stored["content"].replace(with_images(content, "content_id", "thumbnail_id", found.where("owner_kind = 'content'")))
    stored["platform_account"].replace(
        with_images(accounts, "platform_account_id", "account_profile_image_id", found.where("owner_kind = 'account'")))
    return found


def set_account_images(tables, root: str) -> DataFrame:
    """Register the profile images of the accounts that ``merge.account_images`` lists and set them there.

    Returns ``platform_account_id, access_key`` of those accounts.
    """
    stored = VersionedTable(tables.spark, f"{root}/platform_account")
    accounts = stored.read() or tables.platform_account
    listed = merge.account_images(accounts, tables.raw_account).select(F.col("platform_account_id").alias("owner_id"), "access_key")
    files = file_registry(tables.spark, root).register(
        listed.select("access_key").distinct(), last_stored_image(tables.content, accounts, tables.influencer))
    listed.join(files, "access_key").write.mode("overwrite").parquet(f"{root}/account_image")
    found = tables.spark.read.parquet(f"{root}/account_image")
    stored.replace(with_images(accounts, "platform_account_id", "account_profile_image_id", found))
    return found.select(F.col("owner_id").alias("platform_account_id"), "access_key")


IMAGE_REGISTER_SQL = """
WITH c AS (SELECT upper(platform) AS p, external_content_id AS e, thumbnail_info.access_key AS access_key, thumbnail_info.content_type AS t,
                  row_number() OVER (PARTITION BY upper(platform), external_content_id
                                     ORDER BY dt DESC, crawled_at DESC, source_file DESC) AS rn
           FROM raw_content WHERE thumbnail_info.access_key IS NOT NULL AND external_content_id IS NOT NULL),
a AS (SELECT upper(platform) AS p, external_account_id AS e, profile_image_info.access_key AS access_key, profile_image_info.content_type AS t,
             row_number() OVER (PARTITION BY upper(platform), external_account_id ORDER BY crawled_at DESC, source_file DESC) AS rn
      FROM raw_account WHERE profile_image_info.access_key IS NOT NULL)
SELECT 'content' AS owner_kind, s.content_id AS owner_id, c.access_key, coalesce(c.t, 'image/jpeg') AS content_type
FROM content s JOIN c ON c.p = s.platform_type_id AND c.e = s.external_content_id AND c.rn = 1
WHERE s.platform_type_id = 'YOUTUBE' OR (s.platform_type_id = 'INSTAGRAM' AND s.thumbnail_id IS NULL)
UNION ALL
SELECT 'account', s.platform_account_id, a.access_key, coalesce(a.t, 'image/jpeg')
FROM platform_account s JOIN a ON a.p = s.platform_type_id AND a.e = s.external_account_id AND a.rn = 1
WHERE s.platform_type_id = 'YOUTUBE' OR (s.platform_type_id = 'INSTAGRAM' AND s.account_profile_image_id IS NULL)
"""
