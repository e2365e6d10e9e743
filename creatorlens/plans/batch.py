"""Batch runs that write the stored tables: the nightly run of the eight
daily jobs, the refresh after a new account is collected, history
backfills, drop landing and the content merge.

Results go to an ``InsightStore`` on shared storage.  Every run returns a
small DataFrame of row counts per job; the counts are taken from the
materialised job outputs, never by collecting the rows.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from creatorlens.operators.files import _as_date, scope
from creatorlens.plans import images, insights, landing, merge, rankings
from creatorlens.sinks.store import InsightStore
from creatorlens.sinks.versions import VersionedTable

log = logging.getLogger(__name__)

NIGHTLY_JOBS = ["account_insight", "type_insight", "popular_content", "popular_influencer",
                "account_top_content", "trending_influencer", "trending_content", "keyword_trend"]
RANKING_JOBS = ["popular_content", "popular_influencer", "account_top_content",
                "trending_content", "trending_influencer", "keyword_trend"]

COUNT_SCHEMA = StructType([StructField("job", StringType()), StructField("platform", StringType()),
                           StructField("snapshot_date", DateType()),
                           StructField("row_count", LongType())])


STAGED_CONTENT_COLUMNS = ["source_file", "platform", "dt", "account_nickname",
                          "external_content_id", "content_type", "views_count", "likes_count",
                          "comments_count", "tags", "crawled_at"]
STAGED_ACCOUNT_COLUMNS = ["source_file", "platform", "dt", "account_nickname", "category_name",
                          "followers_count", "crawled_at"]


class JobFailed(RuntimeError):
    """A job of a run failed; ``finished`` holds the counts of the jobs before it."""

    def __init__(self, job: str, finished: list[tuple], cause: Exception):
        super().__init__(f"{job} failed: {cause}")
        self.job, self.finished = job, finished


def daily_outputs(raw_content: DataFrame, raw_account: DataFrame, platform_account: DataFrame,
                   content: DataFrame, category_type: DataFrame, platform, day):
    """The eight daily jobs as (result rows, id columns, processed) builders."""
    def account():
        rows = insights.account_insight(raw_content, raw_account, platform_account, platform, day,
                                        keep_unresolved=True)
        return rows, "platform_account_id", None

    def type_():
        rows = insights.type_insight(raw_content, platform_account, platform, day,
                                     keep_unresolved=True)
        return rows, "platform_account_id", None

    def popular():
        return (rankings.popular_content(raw_content, raw_account, content, category_type,
                                         platform, day), ["content_id", "category_type_id"], None)

    def influencer():
        return (rankings.popular_influencer(raw_account, platform_account, category_type,
                                            platform, day), "influencer_id", None)

    def own_top():
        return (rankings.account_top_content(raw_content, platform_account, content, platform, day),
                ["platform_account_id", "content_id"], None)

    def trending_infl():
        return (rankings.trending_influencer(raw_account, platform_account, category_type,
                                             platform, day), "influencer_id", None)

    def trending():
        return (rankings.trending_content(raw_content, raw_account, content, category_type,
                                          platform, day), ["content_id", "category_type_id"], None)

    def keywords():
        return rankings.keyword_trend(raw_content, platform, day), None, None

    return {"account_insight": account, "type_insight": type_, "popular_content": popular,
            "popular_influencer": influencer, "account_top_content": own_top,
            "trending_influencer": trending_infl, "trending_content": trending,
            "keyword_trend": keywords}


def _stored_form(name: str, rows: DataFrame) -> DataFrame:
    """What the daily table keeps of a job's rows (processed files keep everything)."""
    if name == "trending_content":
        return rows.drop("view_delta")
    if name == "trending_influencer":
        return rows.drop("follower_delta")
    if name == "keyword_trend":
        return (rows.groupBy("platform", "snapshot_date")
                .agg(F.sort_array(F.collect_list(F.struct("keyword_rank", "keyword"))).alias("_k"))
                .select("platform", "snapshot_date",
                        F.transform("_k", lambda s: s["keyword"]).alias("keywords")))
    return rows


def result_rows(name: str, rows: DataFrame) -> DataFrame:
    if name in ("account_insight", "type_insight"):
        out = rows.filter(F.col("platform_account_id").isNotNull())
        return out.drop("account_nickname") if name == "type_insight" else out
    return rows


# What names a row of a ranking table beside its day, and the rank that decides between rows of one key.
TABLE_KEYS = {
    "popular_content": (("category_type_id", "content_id"), "content_rank"),
    "trending_content": (("category_type_id", "content_id"), "content_rank"),
    "popular_influencer": (("category_name", "influencer_id"), "influencer_rank"),
    "trending_influencer": (("category_name", "influencer_id"), "influencer_rank"),
    "account_top_content": (("platform_account_id", "content_id"), "content_rank"),
}


def write_job(store: InsightStore, name: str, rows: DataFrame, ids, day: tuple | None = None,
              covers: Collection[tuple] = ()) -> DataFrame:
    """Compute a job's rows once, write table, quarantine and processed files.

    The rows are persisted (memory, spilling to disk) for the three writes
    and the count; a lost executor's blocks are recomputed from lineage.
    Returns the result rows (persisted; the caller unpersists).
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    table = _stored_form(name, rows)
    if name in ("account_insight", "type_insight"):
        store.write_day(name, table, ids, processed=result_rows(name, rows),
                        quarantine_only=("account_nickname",) if name == "type_insight" else (), day=day, covers=covers)
    elif name == "keyword_trend":
        store.write_day(name, table, None, processed=rows, day=day, covers=covers)
    else:
        keys, rank = TABLE_KEYS[name]
        store.write_day(name, table, ids, processed=rows, keys=keys, rank=rank, day=day, covers=covers)
    return result_rows(name, rows)


def stage_day(spark: SparkSession, raw_content: DataFrame, raw_account: DataFrame, platform: str,
              day, stage_root: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw folders a nightly run needs once and keep them on shared storage.

    The run needs the day, the day before and the previous month end.  Only
    the columns the eight jobs use are kept, once per file, so the staged
    copy leaves out the long text fields and the re-delivered copies.
    """
    d = _as_date(day)
    days = [d, d - _dt.timedelta(days=1), d.replace(day=1) - _dt.timedelta(days=1)]
    c_path, a_path = f"{stage_root}/raw_content", f"{stage_root}/raw_account"
    (scope(raw_content, platform, days).select(*STAGED_CONTENT_COLUMNS).distinct()
     .write.mode("overwrite").parquet(c_path))
    (scope(raw_account, platform, days[:2]).select(*STAGED_ACCOUNT_COLUMNS).distinct()
     .write.mode("overwrite").parquet(a_path))
    return spark.read.parquet(c_path), spark.read.parquet(a_path)


def nightly_analysis(spark: SparkSession, tables, platform: str, day, store: InsightStore,
                     stage_root: str) -> DataFrame:
    """Run the eight daily jobs for (platform, day) in order, writing each table.

    A failing job stops the ones after it (those before stay written) and
    raises ``JobFailed``.
    """
    d = _as_date(day)
    rc, ra = stage_day(spark, tables.raw_content, tables.raw_account, platform, d, stage_root)
    builders = daily_outputs(rc, ra, tables.platform_account, tables.content,
                              tables.category_type, platform, d)
    finished: list[tuple] = []
    for name in NIGHTLY_JOBS:
        try:
            rows, ids, _ = builders[name]()
            out = write_job(store, name, rows, ids, (platform, d))
            finished.append((name, platform, d, out.count()))
            out.unpersist()
        except Exception as exc:
            log.error("nightly job %s failed for %s %s", name, platform, d)
            raise JobFailed(name, finished, exc) from exc
    return spark.createDataFrame(finished, COUNT_SCHEMA)


def new_account_refresh(spark: SparkSession, tables, platform: str, day, platform_account_id: int,
                        store: InsightStore) -> DataFrame:
    """Refresh one account's insight, own top contents and type insight for the day.

    Only this account's rows of the day are replaced, in the stored tables and in
    the processed files.
    """
    d, a = _as_date(day), platform_account_id
    jobs = [
        ("account_insight_one", "account_insight", "platform_account_id",
         insights.account_insight(tables.raw_content, tables.raw_account, tables.platform_account,
                                  platform, d, platform_account_id=a)),
        ("account_top_content_one", "account_top_content", "content_id",
         rankings.account_top_content(tables.raw_content, tables.platform_account, tables.content,
                                      platform, d, platform_account_id=a)),
        ("type_insight_one", "type_insight", "platform_account_id",
         insights.type_insight(tables.raw_content, tables.platform_account, platform, d,
                               platform_account_id=a)),
    ]
    counts = []
    for job, table, resolved, rows in jobs:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        store.replace_account(table, rows, a, (platform, d), resolved)
        counts.append((job, a, rows.count()))
        rows.unpersist()
    return spark.createDataFrame(counts, "job string, platform_account_id bigint, row_count bigint")


def _resume(rows: DataFrame, store: InsightStore, name: str) -> DataFrame:
    done = store.finished_days(name)
    return rows if done is None else rows.join(done, ["platform", "snapshot_date"], "left_anti")


def rankings_backfill(spark: SparkSession, tables, store: InsightStore) -> DataFrame:
    """Every ranking job for every platform and crawl day, one pass per job.

    Days already written (from an earlier, stopped run) are skipped, so a
    restart never duplicates them.  Returns row counts per (job, platform,
    day), read back from what is stored.
    """
    builders = daily_outputs(tables.raw_content, tables.raw_account, tables.platform_account,
                              tables.content, tables.category_type, None, None)
    counts = []
    for name in RANKING_JOBS:
        rows, ids, _ = builders[name]()
        write_job(store, name, _resume(rows, store, name), ids).unpersist()
        counts.append(_stored_counts(store, name))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.filter(F.col("row_count") > 0)


def _stored_counts(store: InsightStore, name: str) -> DataFrame:
    """Rows per day of a job's processed files, which hold each of its rows once."""
    lines = store.spark.read.text(store.path("processed", name))
    if "platform" not in lines.columns:
        # No day has a row, so there is no day folder.
        return store.spark.createDataFrame([], COUNT_SCHEMA)
    return (lines.groupBy("platform", "snapshot_date").agg(F.count("*").alias("row_count"))
            .select(F.lit(name).alias("job"), "*"))


def history_backfill(tables, store: InsightStore, name: str) -> DataFrame:
    """Write the account or type insight history, skipping days already stored."""
    if name == "account_insight":
        rows = insights.account_insight(tables.raw_content, tables.raw_account,
                                        tables.platform_account, keep_unresolved=True)
    else:
        rows = insights.type_insight(tables.raw_content, tables.platform_account,
                                     keep_unresolved=True)
    write_job(store, name, _resume(rows, store, name), "platform_account_id").unpersist()
    return store.read(name)


def land_drop(raw_content: DataFrame, raw_account: DataFrame, root: str) -> tuple[str, str]:
    """Land both raw drops under ``root``; returns the two table paths."""
    c, a = f"{root}/landed/raw_content", f"{root}/landed/raw_account"
    landing.write_landed(landing.land_raw_content(raw_content), c, f"{root}/quarantine/raw_content")
    landing.write_landed(landing.land_raw_account(raw_account), a, f"{root}/quarantine/raw_account")
    return c, a


def content_merge(tables, day, root: str) -> DataFrame:
    """Merge one crawl day into the content table and switch readers to the result.

    Works on the newest version under ``root`` if there is one.  New contents, and known
    videos, take the file id of their thumbnail from the register under ``root``.
    Unresolved new records go to ``root/quarantine``.  Rerunning the same day changes
    nothing further.
    """
    stored = VersionedTable(tables.spark, f"{root}/content")
    content = stored.read() or tables.content
    incoming = merge.latest_incoming(tables.raw_content, _as_date(day))
    key = F.col("thumbnail_info.access_key")
    files = images.file_registry(tables.spark, root).register(
        incoming.select(key.alias("access_key")).where("access_key is not null").distinct(),
        images.last_stored_image(content, tables.platform_account, tables.influencer))
    incoming = (incoming.withColumn("access_key", key).join(files.withColumnRenamed("file_id", "thumbnail_id"), "access_key", "left")
                .drop("access_key", "thumbnail_info"))
    merged, quarantine = merge.merge_content(content, incoming, tables.platform_account, merge.next_content_id(content))
    result = stored.replace(merged)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return result


def patch_content(tables, day, root: str) -> DataFrame:
    """Set the descriptions that changed on a crawl day in the content table under ``root``, and return the changes."""
    stored = VersionedTable(tables.spark, f"{root}/content")
    content = stored.read() or tables.content
    merge.content_patch(content, tables.raw_content, day).write.mode("overwrite").parquet(f"{root}/content_patch")
    patch = tables.spark.read.parquet(f"{root}/content_patch")
    stored.replace(merge.apply_content_patch(content, patch))
    return patch
