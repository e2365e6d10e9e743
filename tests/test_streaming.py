"""Streaming ingest: results equal the batch definitions and do not depend on
file order, batch boundaries, re-delivered files or restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creatorlens.sources.tables import Tables
from creatorlens.streaming import ingest
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def drop(spark):
    """The raw drops split into several files, with one file delivered twice."""
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    root = tempfile.mkdtemp(prefix="drop-", dir="/tmp")
    content = t.raw_content.orderBy("source_file")
    content.repartition(5, F.col("dt")).write.parquet(f"{root}/content")
    content.filter(F.dayofmonth("dt") == 1).write.mode("append").parquet(f"{root}/content")
    t.raw_account.repartition(4, F.col("dt")).write.parquet(f"{root}/account")
    return src, root


def files_in(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_keyword_counts_one_file_per_batch(spark, drop):
    src, root = drop
    out = tempfile.mkdtemp(prefix="kw-", dir="/tmp")
    df = ingest.stream_keyword_counts(spark, f"{root}/content", out, max_files_per_trigger=1)
    assert_same(df, duck(src), ingest.STREAM_KEYWORD_COUNTS_SQL)


def test_account_latest_matches_sql(spark, drop):
    src, root = drop
    out = tempfile.mkdtemp(prefix="acc-", dir="/tmp")
    df = ingest.stream_account_latest(spark, f"{root}/account", out, max_files_per_trigger=2)
    assert_same(df, duck(src), ingest.STREAM_ACCOUNT_LATEST_SQL)


def test_restart_resumes_without_double_counting(spark, drop):
    src, root = drop
    out = tempfile.mkdtemp(prefix="kw2-", dir="/tmp")
    files = files_in(f"{root}/content")
    staged = tempfile.mkdtemp(prefix="arrive-", dir="/tmp")
    # First run sees only half of the files; the rest arrive before the restart.
    for f in files[: len(files) // 2]:
        os.link(f"{root}/content/{f}", f"{staged}/{f}")
    ingest.stream_keyword_counts(spark, staged, out, max_files_per_trigger=1)
    for f in files[len(files) // 2:]:
        os.link(f"{root}/content/{f}", f"{staged}/{f}")
    df = ingest.stream_keyword_counts(spark, staged, out, max_files_per_trigger=2)
    assert_same(df, duck(src), ingest.STREAM_KEYWORD_COUNTS_SQL)


def test_content_ingest_is_order_free(spark, drop):
    src, root = drop
    t = Tables(spark, src)
    files = files_in(f"{root}/content")
    results = []
    for order in (files, list(reversed(files))):
        staged = tempfile.mkdtemp(prefix="arrive-", dir="/tmp")
        out = tempfile.mkdtemp(prefix="ing-", dir="/tmp")
        for f in order:
            os.link(f"{root}/content/{f}", f"{staged}/{f}")
        df = ingest.incremental_content_ingest(spark, staged, t.content, t.platform_account, out,
                                               max_files_per_trigger=2)
        # New content ids are open: compare everything else.
        results.append(spark_rows(df.drop("content_id")))
    assert results[0] == results[1]
    stored = t.content.count()
    assert len(results[0]) >= stored


def test_content_ids_survive_later_runs(spark, drop):
    """New contents keep their id when more files arrive, and every record before the first resolving one is set aside."""
    src, root = drop
    t, files = Tables(spark, src), files_in(f"{root}/content")
    staged, out = tempfile.mkdtemp(prefix="arrive-", dir="/tmp"), tempfile.mkdtemp(prefix="ing-", dir="/tmp")
    runs = []
    for part in (files[:2], files[2:]):
        for f in part:
            os.link(f"{root}/content/{f}", f"{staged}/{f}")
        df = ingest.incremental_content_ingest(spark, staged, t.content, t.platform_account, out)
        runs.append({(r.platform_type_id, r.external_content_id, r.title if r.content_id <= 0 else r.content_id) for r in df.collect()})
    assert len(runs[0]) > t.content.count() and runs[0] <= runs[1]
    owners = Counter((a.platform_type_id, a.account_nickname) for a in t.platform_account.collect())
    stored = {(c.platform_type_id, c.external_content_id) for c in t.content.collect()}
    records = {}
    for r in t.raw_content.collect():
        if r.external_content_id is not None and (r.platform.upper(), r.external_content_id) not in stored:
            records.setdefault((r.platform.upper(), r.external_content_id), set()).add((r.dt, r.crawled_at, r.source_file, r.account_nickname))
    want = set()
    for (platform, _), rows in records.items():
        for row in sorted(rows, key=lambda r: r[:3]):
            if owners[platform, row[3]] == 1:
                break
            want.add(row[2])
    assert {r.source_file for r in spark.read.parquet(f"{out}/quarantine").collect()} == want


def brute_ingest(raw_rows, content_rows, account_rows):
    """Plain-Python version of the ingest's final table (new ids left out)."""
    import json
    import re
    from collections import defaultdict

    owners = defaultdict(list)
    for a in account_rows:
        owners[(a["platform_type_id"], a["account_nickname"])].append(a["platform_account_id"])
    files = {r["source_file"]: r for r in raw_rows if r["external_content_id"] is not None}
    recs = defaultdict(list)
    for r in files.values():
        recs[(r["platform"].upper(), r["external_content_id"])].append(r)
    pat = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$")

    def tags(t):
        return json.dumps(list(t) if t is not None else [], ensure_ascii=False, separators=(",", ":"))

    def z(v):
        return v if v is not None else 0

    def update(row, rec, platform):
        row = dict(row)
        if platform == "YOUTUBE":
            row.update(title=rec["title"], description=rec["description"], tags_json=tags(rec["tags"]),
                       total_views=z(rec["views_count"]), total_likes=z(rec["likes_count"]),
                       total_comments=z(rec["comments_count"]), snapshot_date=rec["dt"])
        elif platform == "INSTAGRAM":
            row.update(total_views=max(z(rec["views_count"]), 0), total_likes=max(z(rec["likes_count"]), 0),
                       total_comments=max(z(rec["comments_count"]), 0), snapshot_date=rec["dt"])
        return row

    def order(r):
        return (r["dt"], r["crawled_at"], r["source_file"])

    out, stored_keys = [], set()
    for c in content_rows:
        key = (c["platform_type_id"], c["external_content_id"])
        stored_keys.add(key)
        row = {k: c[k] for k in COLS}
        if key in recs:
            row = update(row, max(recs[key], key=order), c["platform_type_id"])
        out.append(row)
    for key, rs in recs.items():
        if key in stored_keys:
            continue
        rs = sorted(rs, key=order)
        ok = [r for r in rs if len(owners.get((key[0], r["account_nickname"]), [])) == 1]
        if not ok:
            continue
        f = ok[0]
        pub = None
        if f["published_at"] and pat.match(f["published_at"]):
            pub = dt.datetime.fromisoformat(f["published_at"].rstrip("Z"))
        row = dict(platform_account_id=owners[(key[0], f["account_nickname"])][0], platform_type_id=key[0],
                   content_type_id=f["content_type"], external_content_id=key[1], title=f["title"],
                   description=f["description"], duration_seconds=f["duration_seconds"],
                   content_url=f["content_url"], published_at=pub, tags_json=tags(f["tags"]),
                   total_views=f["views_count"] or 0, total_likes=f["likes_count"] or 0,
                   total_comments=f["comments_count"] or 0, snapshot_date=f["dt"])
        if order(rs[-1]) > order(f):
            row = update(row, rs[-1], key[0])
        out.append(row)
    return sorted((tuple(r[k] for k in COLS) for r in out), key=repr)


COLS = ["platform_account_id", "platform_type_id", "content_type_id", "external_content_id", "title",
        "description", "duration_seconds", "content_url", "published_at", "tags_json", "total_views",
        "total_likes", "total_comments", "snapshot_date"]


def test_content_ingest_matches_brute_force(spark, drop):
    src, root = drop
    t = Tables(spark, src)
    out = tempfile.mkdtemp(prefix="ing-", dir="/tmp")
    df = ingest.incremental_content_ingest(spark, f"{root}/content", t.content, t.platform_account, out,
                                           max_files_per_trigger=3)
    got = sorted((tuple(r[k] for k in COLS) for r in df.collect()), key=repr)
    want = brute_ingest(t.raw_content.collect(), t.content.collect(), t.platform_account.collect())
    assert got == want
    assert df.select("content_id").distinct().count() == df.count()


def test_streamed_counts_give_the_daily_top_keywords(spark, drop):
    from creatorlens.plans import rankings
    src, root = drop
    out = tempfile.mkdtemp(prefix="kw3-", dir="/tmp")
    counts = ingest.stream_keyword_counts(spark, f"{root}/content", out, max_files_per_trigger=4)
    got = spark_rows(ingest.daily_top_keywords(counts))
    want = spark_rows(rankings.keyword_trend(Tables(spark, src).raw_content))
    assert got == want


def test_compaction_keeps_the_result(spark, drop):
    src, root = drop
    out = tempfile.mkdtemp(prefix="kw4-", dir="/tmp")
    files = files_in(f"{root}/content")
    staged = tempfile.mkdtemp(prefix="arrive-", dir="/tmp")
    for f in files[:3]:
        os.link(f"{root}/content/{f}", f"{staged}/{f}")
    ingest.stream_keyword_counts(spark, staged, out, max_files_per_trigger=1)
    log = ingest.DeltaLog(spark, f"{out}/state")
    log.compact(*ingest.KEYWORD_MERGE)
    for f in files[3:]:
        os.link(f"{root}/content/{f}", f"{staged}/{f}")
    df = ingest.stream_keyword_counts(spark, staged, out, max_files_per_trigger=1)
    log.compact(*ingest.KEYWORD_MERGE)
    assert_same(df, duck(src), ingest.STREAM_KEYWORD_COUNTS_SQL)
    assert_same(ingest.keyword_counts(log), duck(src), ingest.STREAM_KEYWORD_COUNTS_SQL)
