"""The insight store: partitioned daily tables, processed files, quarantine.

Layout under a root folder (on shared storage):

    tables/<name>/platform=<p>/snapshot_date=<d>/part-*.parquet
    processed/<name>/platform=<p>/snapshot_date=<d>/part-*.json
    quarantine/<name>/platform=<p>/snapshot_date=<d>/part-*.parquet
    finished/<name>/platform=<p>/snapshot_date=<d>/part-*.parquet

Writes use dynamic partition overwrite, so rerunning a day replaces that
day's partitions and never duplicates rows.  A refresh of one account reads
its day, replaces the account's rows and writes the day back.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlens.session import checkpoint_root
from creatorlens.sinks.tables import read_if_written

PARTITIONS = ["platform", "snapshot_date"]


class InsightStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, area: str, name: str) -> str:
        return f"{self.root}/{area}/{name}"

    def read(self, name: str, area: str = "tables") -> DataFrame | None:
        return read_if_written(self.spark, self.path(area, name))

    def _days(self, area: str, name: str, fmt: str, partitions: list[str]) -> set[tuple]:
        """The partitions of an area that hold rows."""
        rows = read_if_written(self.spark, self.path(area, name), "text" if fmt == "json" else fmt)
        if rows is None or not set(partitions) <= set(rows.columns):
            return set()
        return {tuple(r) for r in rows.select(*partitions).distinct().collect()}

    def _write(self, df: DataFrame, area: str, name: str, fmt: str = "parquet",
               partitions: list[str] = PARTITIONS, day: tuple | None = None, covers: Collection[tuple] = ()) -> None:
        if day:
            # One known day: its partition is replaced even if the run has no rows for it.
            folder = "/".join(f"{c}={v}" for c, v in zip(partitions, day))
            df.drop(*partitions).write.mode("overwrite").format(fmt).save(f"{self.path(area, name)}/{folder}")
            return
        if covers:
            # Partitions without new rows would keep their old ones.
            left = self._days(area, name, fmt, partitions) & set(covers)
            for stale in left - {tuple(r) for r in df.select(*partitions).distinct().collect()} if left else ():
                self._write(df.limit(0), area, name, fmt, partitions, stale)
        # Daily result tables hold at most one row per account (or per ranked
        # slot) and day, so one task per day partition writes one file per day.
        # The number of tasks is set, since Spark would merge small days into one
        # task, which then writes hundreds of files one after another.  The struct
        # keeps rows that are grouped by day already from skipping this step.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (df.repartition(tasks, F.struct(*partitions)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).format(fmt).save(self.path(area, name)))

    def write_day(self, name: str, rows: DataFrame, resolved: str | list[str] | None = None,
                  processed: DataFrame | None = None,
                  partitions: list[str] = PARTITIONS,
                  quarantine_only: tuple[str, ...] = (), keys: tuple[str, ...] = (),
                  rank: str | None = None, day: tuple | None = None, covers: Collection[tuple] = ()) -> None:
        """Write a job's rows: the table, its processed files and its quarantine.

        Rows whose ``resolved`` id columns are null go to quarantine only.
        ``processed`` (default: all rows) is written as JSON lines.
        ``quarantine_only`` columns identify quarantined rows and are not
        kept in the table.  With ``keys`` the table keeps the row of best
        ``rank`` for each key and day.  ``day`` names the one (platform, date)
        that a run covers, whose earlier rows then go even if it has none;
        ``covers`` does so for several days.
        """
        cols = [resolved] if isinstance(resolved, str) else (resolved or [])
        ok = F.lit(True)
        for c in cols:
            ok = ok & F.col(c).isNotNull()
        rows = rows.withColumn("_ok", ok)
        if cols:
            self._write(rows.filter(~F.col("_ok")).drop("_ok"), "quarantine", name,
                        partitions=partitions, day=day, covers=covers)
        self._write((processed if processed is not None else rows.drop("_ok")), "processed", name,
                    "json", partitions, day, covers)
        table = rows.filter("_ok").drop("_ok", *quarantine_only)
        if keys:
            best = Window.partitionBy(*partitions, *keys).orderBy(rank)
            table = table.withColumn("_best", F.row_number().over(best)).filter("_best = 1").drop("_best")
        self._write(table, "tables", name, partitions=partitions, day=day, covers=covers)
        # Marked last, and only here: a day that a single-account refresh has touched is not finished.
        self._write(rows.select(*partitions).distinct().withColumn("finished", F.lit(True)), "finished", name,
                    partitions=partitions)

    def replace_account(self, name: str, rows: DataFrame, account: int, day: tuple, resolved: str = "platform_account_id") -> None:
        """Put ``rows`` in place of what a (platform, date) holds of one account, also when there are none.

        Rows of other accounts stay.  Rows whose ``resolved`` column is null are kept in the
        processed files only.
        """
        rows = rows.drop(*PARTITIONS)
        folder = "/".join(f"{c}={v}" for c, v in zip(PARTITIONS, day))
        checkpoint_root(self.spark)
        for area, fmt, new in (("tables", "parquet", rows.where(F.col(resolved).isNotNull())), ("processed", "json", rows)):
            path = f"{self.path(area, name)}/{folder}"
            earlier = read_if_written(self.spark, path, fmt, rows.schema if fmt == "json" else None)
            if earlier is not None:
                others = earlier.where(~F.col("platform_account_id").eqNullSafe(F.lit(account)))
                new = others.unionByName(new.select(*earlier.columns))
            # Stored first, so that no file is read and overwritten by one job.
            new.checkpoint().write.mode("overwrite").format(fmt).save(path)

    def read_processed(self, name: str, schema) -> DataFrame:
        """Processed JSON files of a job, read with a declared schema.

        Only ``*.json`` files count; blank or malformed lines are dropped
        rather than failing the read.  Partition folders (platform,
        snapshot_date) are discovered as columns.
        """
        return (self.spark.read.schema(schema).option("mode", "DROPMALFORMED")
                .option("pathGlobFilter", "*.json").json(self.path("processed", name)))

    def finished_days(self, name: str) -> DataFrame | None:
        """(platform, snapshot_date) days of ``name`` that a full run has written."""
        done = self.read(name, "finished")
        return None if done is None else done.select(*PARTITIONS).distinct()
