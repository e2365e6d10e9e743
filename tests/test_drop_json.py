"""The JSON drop reader: an exact round trip of table rows written as drop files."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from creatorlens.sources.drop_json import read_drop
from creatorlens.sources.tables import Tables
from tests.conftest import data_dir


def camel(name):
    head, *rest = name.split("_")
    return head + "".join(p.title() for p in rest)


def test_content_round_trip(spark):
    rows = [r for r in Tables(spark, data_dir("sf0.001")).raw_content
            .filter(F.col("platform") == "youtube").dropDuplicates(["source_file"])
            .orderBy("source_file").collect()]
    root = tempfile.mkdtemp(prefix="drop-", dir="/tmp")
    skip = {"source_file", "platform", "dt", "crawled_at"}
    for r in rows:
        path = os.path.join(root, r["source_file"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        doc = {}
        for k, v in r.asDict(recursive=True).items():
            if k in skip:
                continue
            if isinstance(v, dict):
                v = {camel(a): b for a, b in v.items()}
            doc[camel(k)] = v
        with open(path, "w") as f:
            json.dump(doc, f, ensure_ascii=False, indent=2)
        ts = r["crawled_at"].replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))
    day_dir = os.path.dirname(os.path.join(root, rows[0]["source_file"]))
    for name, text in (("broken", "{ not json"), ("_broken", "{ not json"), ("_blank", " \n")):
        with open(os.path.join(day_dir, f"{name}.json"), "w") as f:
            f.write(text)  # deliberately corrupted files, made up for the test
    with open(os.path.join(day_dir, "notes.txt"), "w") as f:
        f.write("{}")
    got = read_drop(spark, root, "content").orderBy("source_file").collect()
    assert [g.asDict(recursive=True) for g in got] == [r.asDict(recursive=True) for r in rows]


def test_names_that_start_with_a_mark(spark):
    root = tempfile.mkdtemp(prefix="drop-", dir="/tmp")
    folder = os.path.join(root, "raw_data/youtube/content/2025/07/01")
    os.makedirs(folder)
    for name in ("_a_1", ".b_2"):
        with open(os.path.join(folder, f"{name}.json"), "w") as f:
            json.dump({"externalContentId": name[:2], "viewsCount": 3, "tags": ["x", None]}, f, indent=1)
    found = {r.source_file: r for r in read_drop(spark, root, "content", "youtube", "2025-07-01").collect()}
    assert sorted(found) == [f"raw_data/youtube/content/2025/07/01/{n}.json" for n in (".b_2", "_a_1")]
    row = found["raw_data/youtube/content/2025/07/01/_a_1.json"]
    assert (row.external_content_id, row.views_count, row.tags, row.dt) == ("_a", 3, ["x", None], dt.date(2025, 7, 1))


def test_missing_day_reads_empty_typed(spark):
    root = tempfile.mkdtemp(prefix="drop-", dir="/tmp")
    df = read_drop(spark, root, "platform_account", "youtube", "2025-01-01")
    assert df.count() == 0
    assert [f.name for f in df.schema.fields][:3] == ["source_file", "platform", "dt"]
