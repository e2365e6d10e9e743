"""Streaming ingest of the raw drop with exactly-once, order-free results.

The drop is read as a file stream.  Each micro-batch goes through
``foreachBatch``: its files are checked against the files already seen
(a table on shared storage, partitioned by day folder and batch id), and
only new files contribute.  A batch writes its contribution as a delta
partition named by its batch id, overwriting that partition, so replaying
a batch after a failure rewrites the same delta instead of adding it
twice.  The current result is an aggregate over the deltas whose merge
functions (sum, min, max over ordered structs) are commutative, so it does
not depend on arrival order or batch boundaries.  Progress is kept in the
stream's checkpoint; a restart continues from the last finished batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators.resolve import platform_type, resolved_accounts
from creatorlens.plans.merge import CONTENT_COLUMNS, published_ts
from creatorlens.functions.text import tag_list_json
from creatorlens.operators.topk import top_k
from creatorlens.plans.merge import next_content_id
from creatorlens.sinks.registry import IdRegistry
from creatorlens.sinks.tables import read_if_written
from creatorlens.sinks.versions import VersionedTable
from creatorlens.sources.schemas import RAW_ACCOUNT, RAW_CONTENT


# Files that one micro-batch takes, so that a backlog is worked off in steps.
MAX_FILES = 1000


def drop_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw drop at ``path``, a folder or a pattern, as a parquet file stream with its declared schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES)
            .parquet(path))


class DeltaLog:
    """Per-batch deltas and the seen-file index of one streaming job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.root}/{name}")

    def new_files(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of files not seen in an earlier batch (copies within the batch collapsed)."""
        batch = batch.distinct()
        seen = self._read("seen")
        if seen is not None:
            days = [r["dt"] for r in batch.select("dt").distinct().collect()]
            prior = seen.filter((F.col("batch_id") < batch_id) & F.col("dt").isin(days))
            batch = batch.join(prior.select("source_file"), "source_file", "left_anti")
        return batch

    def _overwrite(self, df: DataFrame, name: str, partitions: list[str]) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(f"{self.root}/{name}"))

    def record(self, delta: DataFrame, files: DataFrame, batch_id: int) -> None:
        """Write the batch's delta, then mark its files as seen (both idempotent)."""
        self._overwrite(delta.withColumn("batch_id", F.lit(batch_id)), "deltas", ["batch_id"])
        self._overwrite(files.select("source_file", "dt").distinct()
                        .withColumn("batch_id", F.lit(batch_id)), "seen", ["dt", "batch_id"])

    def record_aside(self, rows: DataFrame, batch_id: int) -> None:
        """Keep rows of a batch that its delta does not hold (idempotent)."""
        self._overwrite(rows.withColumn("batch_id", F.lit(batch_id)), "aside", ["batch_id"])

    def aside(self) -> DataFrame | None:
        return self._read("aside")

    def deltas(self) -> DataFrame | None:
        """Every contribution so far: the latest compacted base plus later deltas."""
        deltas = self._read("deltas")
        base = self._latest_base()
        if base is None:
            return deltas
        upto, rows = base
        later = None if deltas is None else deltas.filter(F.col("batch_id") > upto)
        return rows if later is None else rows.unionByName(later)

    def _latest_base(self):
        bases = self._read("base")
        if bases is None:
            return None
        upto = bases.agg(F.max("upto").alias("u")).first()["u"]
        rows = bases.filter(F.col("upto") == upto).drop("upto").withColumn(
            "batch_id", F.lit(upto).cast("long"))
        return upto, rows

    def compact(self, keys: list[str], merges: dict[str, Callable]) -> None:
        """Fold every delta so far into one base keyed by ``keys``.

        ``merges`` maps each value column to its merge aggregate (sum, min or
        max), the same ones the result uses, so the result is unchanged.
        The base is written as a new ``upto=<last batch>`` partition; later
        reads take the newest base and only the deltas after it.  Run it while
        the stream is stopped (between runs), so no batch at or before the
        base can be replayed afterwards.
        """
        deltas = self.deltas()
        if deltas is None:
            return
        upto = deltas.agg(F.max("batch_id").alias("b")).first()["b"]
        folded = deltas.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in merges.items()])
        self._overwrite(folded.withColumn("upto", F.lit(upto).cast("long")), "base", ["upto"])


def run_stream(stream: DataFrame, log: DeltaLog, contribution: Callable[[DataFrame], DataFrame],
               checkpoint: str, columns: list[str], aside: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process everything available now, one ``foreachBatch`` merge per micro-batch.

    ``aside`` picks rows to keep one by one beside the delta.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = log.new_files(batch.select(*columns), batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        if aside:
            log.record_aside(aside(new), batch_id)
        log.record(contribution(new), new, batch_id)
        new.unpersist()

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ------------------------------------------------------------------ keyword counts

KEYWORD_COLUMNS = ["source_file", "platform", "dt", "tags"]


def keyword_delta(files: DataFrame) -> DataFrame:
    tags = files.select("platform", "dt", F.explode("tags").alias("keyword"))
    return (tags.filter(F.col("keyword").isNotNull() & (F.length("keyword") >= 2))
            .groupBy("platform", "dt", "keyword").agg(F.count(F.lit(1)).alias("frequency")))


STREAM_KEYWORD_COUNTS_SQL = """
WITH f AS (SELECT DISTINCT source_file, platform, dt, tags FROM raw_content),
o AS (SELECT platform, dt, unnest(tags) AS keyword FROM f WHERE tags IS NOT NULL)
SELECT platform, dt, keyword, COUNT(*)::BIGINT AS frequency FROM o
WHERE keyword IS NOT NULL AND length(keyword) >= 2 GROUP BY ALL
"""


KEYWORD_MERGE = (["platform", "dt", "keyword"], {"frequency": F.sum})


def keyword_counts(log: DeltaLog) -> DataFrame:
    d = log.deltas()
    return d.groupBy("platform", "dt", "keyword").agg(
        F.sum("frequency").cast("bigint").alias("frequency"))


def daily_top_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` keywords of every (platform, day) from the streamed counts."""
    ranked = top_k(counts, ["platform", "dt"], [F.col("frequency").desc(), F.col("keyword").asc()],
                   k, "keyword_rank")
    return ranked.select("platform", F.col("dt").alias("snapshot_date"), "keyword_rank", "keyword",
                         "frequency")


# ------------------------------------------------------------------ latest account profile

ACCOUNT_COLUMNS = ["source_file", "platform", "dt", "external_account_id", "account_nickname",
                   "category_name", "followers_count", "posts_count", "crawled_at"]
_ACCOUNT_VALUES = ["account_nickname", "category_name", "followers_count", "posts_count"]


def account_delta(files: DataFrame) -> DataFrame:
    pick = F.struct("dt", "crawled_at", "source_file", *_ACCOUNT_VALUES)
    return files.groupBy("platform", "external_account_id").agg(
        F.max(pick).alias("latest"), F.count(F.lit(1)).alias("files"))


STREAM_ACCOUNT_LATEST_SQL = """
WITH f AS (SELECT DISTINCT source_file, platform, dt, external_account_id, account_nickname, category_name,
                  followers_count, posts_count, crawled_at FROM raw_account),
p AS (SELECT *, row_number() OVER (PARTITION BY platform, external_account_id
                                   ORDER BY dt DESC, crawled_at DESC, source_file DESC) AS rn FROM f)
SELECT p.platform, p.external_account_id, p.dt, p.account_nickname, p.category_name, p.followers_count,
       p.posts_count, c.n AS files_seen
FROM p JOIN (SELECT platform, external_account_id, COUNT(*)::BIGINT AS n FROM f GROUP BY ALL) c
USING (platform, external_account_id) WHERE rn = 1
"""


ACCOUNT_MERGE = (["platform", "external_account_id"], {"latest": F.max, "files": F.sum})


def latest_accounts(log: DeltaLog) -> DataFrame:
    d = log.deltas().groupBy("platform", "external_account_id").agg(
        F.max("latest").alias("l"), F.sum("files").cast("bigint").alias("files_seen"))
    return d.select("platform", "external_account_id", F.col("l.dt").alias("dt"),
                    *[F.col(f"l.{c}").alias(c) for c in _ACCOUNT_VALUES], "files_seen")


# ------------------------------------------------------------------ content ingest

CONTENT_STREAM_COLUMNS = ["source_file", "platform", "dt", "crawled_at", "account_nickname",
                          "external_content_id", "content_type", "title", "description",
                          "duration_seconds", "content_url", "published_at", "tags",
                          "views_count", "likes_count", "comments_count"]
_RECORD = ["dt", "crawled_at", "source_file", "content_type", "title", "description",
           "duration_seconds", "content_url", "published_at", "tags", "views_count", "likes_count",
           "comments_count", "account_nickname"]


def with_accounts(files: DataFrame, platform_account: DataFrame) -> DataFrame:
    """The records with an external id, with their key and the account that their nickname resolves to, or null."""
    acc = resolved_accounts(platform_account).select(
        F.col("platform_type_id").alias("_p"), F.col("account_nickname").alias("_n"),
        "platform_account_id")
    rows = (files.filter(F.col("external_content_id").isNotNull())
            .withColumn("platform_type_id", platform_type(F.col("platform"))))
    return rows.join(acc, (F.col("platform_type_id") == F.col("_p"))
                     & (F.col("account_nickname") == F.col("_n")), "left").drop("_p", "_n")


def content_delta(platform_account: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per key: the earliest record whose nickname resolves and the latest record."""
    def delta(files: DataFrame) -> DataFrame:
        rec = F.struct(*_RECORD, "platform_account_id")
        return with_accounts(files, platform_account).groupBy("platform_type_id", "external_content_id").agg(
            F.min(F.when(F.col("platform_account_id").isNotNull(), rec)).alias("first_ok"),
            F.max(rec).alias("last"))

    return delta


def unresolved_records(platform_account: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """The records whose nickname does not resolve."""
    return lambda files: with_accounts(files, platform_account).filter("platform_account_id is null").select(
        "platform_type_id", "external_content_id", *_RECORD)


CONTENT_MERGE = (["platform_type_id", "external_content_id"], {"first_ok": F.min, "last": F.max})


def ingest_result(content: DataFrame, log: DeltaLog, registry: IdRegistry) -> tuple[DataFrame, DataFrame]:
    """The content table after applying every ingested record, and the quarantine.

    New contents take their id from ``registry``, so it stays the same in later runs.

    Stored keys take the update rules from their latest record.  A new key
    is inserted from its earliest resolving record and then updated by its
    latest record when that one is later.  Records of new keys before the
    first resolving one (or of keys that never resolve) are quarantined.
    """
    state = log.deltas().groupBy("platform_type_id", "external_content_id").agg(
        F.min("first_ok").alias("first_ok"), F.max("last").alias("last"))
    stored = content.select(*CONTENT_COLUMNS)
    s = state.select(F.col("platform_type_id").alias("s_p"),
                     F.col("external_content_id").alias("s_e"), "first_ok", "last")
    joined = stored.join(s, (F.col("platform_type_id") == F.col("s_p"))
                         & (F.col("external_content_id") == F.col("s_e")), "left")
    upd = F.col("last")
    video = upd.isNotNull() & (F.col("platform_type_id") == F.lit("YOUTUBE"))
    photo = upd.isNotNull() & (F.col("platform_type_id") == F.lit("INSTAGRAM"))

    def updated_columns(existing: dict, is_video, is_photo, rec):
        def total(name, raw):
            v = F.coalesce(rec[raw], F.lit(0))
            return (F.when(is_video, v).when(is_photo, F.greatest(v, F.lit(0)))
                    .otherwise(existing[name])).cast("bigint").alias(name)

        return [
            existing["content_id"].alias("content_id"),
            existing["platform_account_id"].alias("platform_account_id"),
            existing["platform_type_id"].alias("platform_type_id"),
            existing["content_type_id"].alias("content_type_id"),
            existing["external_content_id"].alias("external_content_id"),
            F.when(is_video, rec["title"]).otherwise(existing["title"]).alias("title"),
            F.when(is_video, rec["description"]).otherwise(existing["description"]).alias("description"),
            existing["duration_seconds"].alias("duration_seconds"),
            existing["content_url"].alias("content_url"),
            existing["published_at"].alias("published_at"),
            F.when(is_video, tag_list_json(rec["tags"])).otherwise(existing["tags_json"]).alias("tags_json"),
            total("total_views", "views_count"), total("total_likes", "likes_count"),
            total("total_comments", "comments_count"),
            F.when(is_video | is_photo, rec["dt"]).otherwise(existing["snapshot_date"]).alias(
                "snapshot_date"),
        ]

    kept = joined.select(*updated_columns({c: F.col(c) for c in CONTENT_COLUMNS}, video, photo, upd))

    known = stored.select(F.col("platform_type_id").alias("k_p"),
                          F.col("external_content_id").alias("k_e")).distinct()
    new = state.join(known, (F.col("platform_type_id") == F.col("k_p"))
                     & (F.col("external_content_id") == F.col("k_e")), "left_anti")
    ins = new.filter(F.col("first_ok").isNotNull())
    key = ["platform_type_id", "external_content_id"]
    order = [F.struct(*[r[c] for c in ("dt", "crawled_at", "source_file")]) for r in ({c: F.col(c) for c in _RECORD}, F.col("first_ok"))]
    aside = log.aside()
    if aside is None:
        # Every record so far resolves.
        aside = state.filter("false").select(*key, *[F.col("last")[c].alias(c) for c in _RECORD])
    quarantine = (aside.join(new.select(*key, "first_ok"), key)
                  .filter(F.col("first_ok").isNull() | (order[0] < order[1])).drop("first_ok", "batch_id"))
    r = F.col("first_ok")
    base = ins.select(
        F.lit(None).cast("bigint").alias("content_id"),
        r["platform_account_id"].alias("platform_account_id"), "platform_type_id",
        r["content_type"].alias("content_type_id"), "external_content_id",
        r["title"].alias("title"), r["description"].alias("description"),
        r["duration_seconds"].alias("duration_seconds"), r["content_url"].alias("content_url"),
        published_ts(r["published_at"]).alias("published_at"),
        tag_list_json(r["tags"]).alias("tags_json"),
        F.coalesce(r["views_count"], F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(r["likes_count"], F.lit(0)).cast("bigint").alias("total_likes"),
        F.coalesce(r["comments_count"], F.lit(0)).cast("bigint").alias("total_comments"),
        r["dt"].alias("snapshot_date"), F.col("last"), F.col("first_ok"))
    later = F.col("last") > F.col("first_ok")
    inserted = base.select(*updated_columns(
        {c: F.col(c) for c in CONTENT_COLUMNS},
        later & (F.col("platform_type_id") == F.lit("YOUTUBE")),
        later & (F.col("platform_type_id") == F.lit("INSTAGRAM")), F.col("last")))
    ids = registry.register(ins.select(*key), above=next_content_id(content) - 1)
    inserted = inserted.drop("content_id").join(ids, key)
    return kept.unionByName(inserted.select(*CONTENT_COLUMNS)), quarantine


# ------------------------------------------------------------------ entry points

def stream_keyword_counts(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    log = DeltaLog(spark, f"{root}/state")
    run_stream(drop_stream(spark, source, RAW_CONTENT, max_files_per_trigger), log,
               keyword_delta, f"{root}/checkpoint", KEYWORD_COLUMNS)
    return keyword_counts(log)


def stream_account_latest(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    log = DeltaLog(spark, f"{root}/state")
    run_stream(drop_stream(spark, source, RAW_ACCOUNT, max_files_per_trigger), log,
               account_delta, f"{root}/checkpoint", ACCOUNT_COLUMNS)
    return latest_accounts(log)


def incremental_content_ingest(spark: SparkSession, source: str, content: DataFrame,
                               platform_account: DataFrame, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the content table under ``root`` up to date with the drop; unresolved records go to ``root/quarantine``."""
    log = DeltaLog(spark, f"{root}/state")
    run_stream(drop_stream(spark, source, RAW_CONTENT, max_files_per_trigger), log,
               content_delta(platform_account), f"{root}/checkpoint", CONTENT_STREAM_COLUMNS, unresolved_records(platform_account))
    registry = IdRegistry(spark, f"{root}/content_key", ["platform_type_id", "external_content_id"], "content_id")
    table, quarantine = ingest_result(content, log, registry)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return VersionedTable(spark, f"{root}/content").replace(table)
