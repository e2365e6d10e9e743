"""Reading the raw crawl drop in its original form: one JSON document per file.

The drop keeps files under ``<root>/raw_data/<platform>/<entity>/yyyy/MM/dd/``
(entity ``content`` or ``platform_account``), field names in camelCase.
This reader applies a declared schema (never inference), takes platform and
day from the folder, the file key as ``source_file``, and, for content
files, the file's arrival (modification) time as ``crawled_at``.  Blank or
malformed files and non-JSON keys are skipped; a day with no folder reads
as an empty typed frame.  The result has the columns of the landed
``raw_content`` / ``raw_account`` tables, so every job runs on it.

Spark's file listing leaves out names that start with ``_`` or ``.``, but ids
such as ``_abc`` are ordinary file keys here.  Tasks list the day folders for
those names and read them by path, through Arrow's file systems (local, S3,
GCS, Azure, HDFS).
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from creatorlens.sources.schemas import RAW_ACCOUNT, RAW_CONTENT


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


_ASSET = _s(("accessKey", StringType()), ("contentType", StringType()))

# Field names and types of the JSON documents the crawler writes.
CONTENT_DOCUMENT = _s(
    ("accountNickname", StringType()), ("externalContentId", StringType()),
    ("platformType", StringType()), ("contentType", StringType()), ("title", StringType()),
    ("description", StringType()), ("durationSeconds", LongType()), ("contentUrl", StringType()),
    ("publishedAt", StringType()), ("tags", ArrayType(StringType())), ("viewsCount", LongType()),
    ("likesCount", LongType()), ("commentsCount", LongType()), ("thumbnailInfo", _ASSET))
ACCOUNT_DOCUMENT = _s(
    ("externalAccountId", StringType()), ("accountNickname", StringType()),
    ("categoryName", StringType()), ("accountUrl", StringType()), ("followersCount", LongType()),
    ("postsCount", LongType()), ("crawledAt", StringType()), ("profileImageInfo", _ASSET))

ENTITIES = {"content": (CONTENT_DOCUMENT, RAW_CONTENT),
            "platform_account": (ACCOUNT_DOCUMENT, RAW_ACCOUNT)}


def drop_glob(root: str, entity: str, platform: str | None = None, day=None) -> str:
    folder = "*/*/*" if day is None else _dt.date.fromisoformat(str(day)).strftime("%Y/%m/%d")
    return f"{root.rstrip('/')}/raw_data/{platform or '*'}/{entity}/{folder}/*.json"


def _read_unlisted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path, modification time and text of the files in each folder that Spark's listing leaves out."""
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            store, path = fs.FileSystem.from_uri(folder)
            for file in store.get_file_info(fs.FileSelector(path)):
                if file.is_file and file.base_name.startswith(("_", ".")) and file.base_name.endswith(".json"):
                    with store.open_input_stream(file.path) as stream:
                        text = stream.read().decode("utf-8", "replace")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.path]), pa.array([file.mtime], pa.timestamp("us", "UTC")), pa.array([text])],
                        ["path", "modified", "text"])


def _unlisted_documents(spark: SparkSession, files: str, document: StructType) -> DataFrame | None:
    """The documents that Spark's listing leaves out, with ``path`` and ``modified``; None without a day folder."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(files.rsplit("/", 1)[0])
    found = glob.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(glob)
    # Arrow's names for the local file system and S3.
    folders = [(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", f.getPath().toUri().toString())),) for f in found or []]
    if not folders:
        return None
    parsed = StructType([*document.fields, StructField("_malformed", StringType())])
    texts = (spark.createDataFrame(folders, "folder string").repartition(min(len(folders), 1000))
             .mapInArrow(_read_unlisted, "path string, modified timestamp, text string"))
    return (texts.withColumn("doc", F.from_json("text", parsed, {"columnNameOfCorruptRecord": "_malformed"}))
            .filter(F.col("doc").isNotNull() & F.col("doc._malformed").isNull() & (F.trim("text") != ""))
            .select("path", "modified", *[F.col(f"doc.{f.name}") for f in document.fields]))


def _snake(name: str) -> str:
    return "".join("_" + c.lower() if c.isupper() else c for c in name)


def read_drop(spark: SparkSession, root: str, entity: str, platform: str | None = None,
              day=None) -> DataFrame:
    """The drop's ``entity`` files (of one platform / day if given) as a typed frame."""
    document, table = ENTITIES[entity]
    files = drop_glob(root, entity, platform, day)
    try:
        docs = (spark.read.schema(document).option("multiLine", True)
                .option("mode", "DROPMALFORMED").json(files)
                .select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").alias("modified"), "*"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            docs = None
        else:
            raise
    unlisted = _unlisted_documents(spark, files, document)
    if docs is None and unlisted is None:
        return spark.createDataFrame([], table)
    docs = docs.unionByName(unlisted) if docs is not None and unlisted is not None else docs or unlisted
    path = F.col("path")
    cols = {
        "source_file": F.regexp_extract(path, r"(raw_data/.*)$", 1),
        "platform": F.regexp_extract(path, r"raw_data/([^/]+)/", 1),
        "dt": F.to_date(F.regexp_extract(path, r"/(\d{4}/\d{2}/\d{2})/[^/]*$", 1), "yyyy/MM/dd"),
        "crawled_at": F.col("modified"),
    }
    for f in document.fields:
        name = _snake(f.name)
        value = F.col(f.name)
        if isinstance(f.dataType, StructType):
            value = F.when(F.col(f.name).isNotNull(), F.struct(
                *[F.col(f"{f.name}.{g.name}").alias(_snake(g.name)) for g in f.dataType.fields]))
        cols[name] = value
    return docs.select(*[cols[c.name].cast(c.dataType).alias(c.name) for c in table.fields])
