"""Landing the raw drops as typed, partitioned tables.

The drop is read with its declared schema (never inferred), copies of a
file collapse to one row, times are parsed, and a validity flag marks
records the jobs cannot use.  The landed table is partitioned by platform
and day so daily jobs prune to the folders they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.parse import local_timestamp
from creatorlens.plans.merge import published_ts
from creatorlens.sinks.tables import read_if_written, write_days

CRAWLED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

RAW_CONTENT_LANDING_COLUMNS = ["source_file", "platform", "dt", "account_nickname",
                               "external_content_id", "views_count", "published_ts", "valid"]
RAW_ACCOUNT_LANDING_COLUMNS = ["source_file", "platform", "dt", "external_account_id",
                               "account_nickname", "category_name", "followers_count",
                               "crawled_ts", "valid"]


def land_raw_content(raw_content: DataFrame) -> DataFrame:
    """One row per file with all columns, published_ts and the validity flag."""
    files = raw_content.distinct()
    valid = (F.col("external_content_id").isNotNull() & F.col("account_nickname").isNotNull()
             & (F.upper("platform_type") == F.upper("platform")))
    return files.withColumn("published_ts", published_ts(F.col("published_at"))).withColumn(
        "valid", F.coalesce(valid, F.lit(False)))


def land_raw_account(raw_account: DataFrame) -> DataFrame:
    """One row per account file with crawled_ts and the validity flag."""
    files = raw_account.distinct()
    valid = (F.col("account_nickname").isNotNull() & F.col("followers_count").isNotNull()
             & (F.col("followers_count") >= 0))
    return files.withColumn("crawled_ts", local_timestamp(F.col("crawled_at"), CRAWLED_PATTERN)
                            ).withColumn("valid", F.coalesce(valid, F.lit(False)))


def write_landed(landed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write a landed drop: every row to the table, invalid rows also to quarantine.

    A rerun replaces only the (platform, dt) folders it lands.  Spark sizes the writing
    tasks by the data, so a large day is written by many and small days share one.  The
    invalid rows are taken from the days just written, not computed again.
    """
    write_days(landed, table_path)
    table = read_if_written(landed.sparkSession, table_path)
    if table is not None:
        days = landed.select("platform", "dt").distinct()
        write_days(table.join(days, ["platform", "dt"], "left_semi").filter(~F.col("valid")), quarantine_path)


RAW_CONTENT_LANDING_SQL = r"""
SELECT source_file, platform, dt, account_nickname, external_content_id, views_count,
  CASE WHEN regexp_matches(published_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$$')
       THEN TRY_CAST(replace(published_at, 'Z', '') AS TIMESTAMP) END AS published_ts,
  COALESCE(external_content_id IS NOT NULL AND account_nickname IS NOT NULL
           AND upper(platform_type) = upper(platform), FALSE) AS valid
FROM (SELECT DISTINCT ON (source_file) * FROM raw_content)
"""

RAW_ACCOUNT_LANDING_SQL = r"""
SELECT source_file, platform, dt, external_account_id, account_nickname, category_name, followers_count,
  CASE WHEN regexp_matches(crawled_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$$')
       THEN TRY_CAST(crawled_at AS TIMESTAMP) END AS crawled_ts,
  COALESCE(account_nickname IS NOT NULL AND followers_count IS NOT NULL AND followers_count >= 0, FALSE)
    AS valid
FROM (SELECT DISTINCT ON (source_file) * FROM raw_account)
"""
