"""The streaming jobs read tables that are folders of part files as well as single files."""

import datetime as dt

import pytest

from creatorlens import jobs
from creatorlens.sources.schemas import SCHEMAS

DAY = dt.date(2025, 3, 1)
T0 = dt.datetime(2025, 3, 1, 8)


def write(spark, folder, name, rows, parts):
    """Store ``rows`` (dicts; columns left out are null) as table ``name`` in ``parts`` part files."""
    schema = SCHEMAS[name]
    df = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    df.repartition(parts).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(params=["folder", "file"])
def tables(spark, tmp_path, request):
    """Crawled files made up for the test: two contents and one account, with a re-delivered file."""
    made, folder = tmp_path / "made", tmp_path / "tables"
    content = [dict(source_file=f"c{i}", platform="youtube", dt=DAY, account_nickname="ann", external_content_id=f"v{i}",
                    content_type="VIDEO_LONG", title=f"title {i}", content_url="u", tags=["tea", f"no{i}"], views_count=i, crawled_at=T0)
               for i in (1, 2)]
    account = [dict(source_file=f"a{i}", platform="youtube", dt=DAY, external_account_id="UC1", account_nickname="ann",
                    followers_count=i, crawled_at=f"2025-03-01T0{i}:00:00") for i in (1, 2)]
    stored = dict(content_id=7, platform_account_id=1, platform_type_id="YOUTUBE", content_type_id="VIDEO_LONG",
                  external_content_id="v1", title="old", content_url="u", total_views=0, snapshot_date=DAY)
    parts = 2 if request.param == "folder" else 1
    write(spark, made, "raw_content", [*content, content[0]], parts)
    write(spark, made, "raw_account", account, parts)
    write(spark, made, "content", [stored], 1)
    write(spark, made, "platform_account", [dict(platform_account_id=1, influencer_id=1, platform_type_id="YOUTUBE", account_nickname="ann")], 1)
    if request.param == "folder":
        return str(made)
    folder.mkdir()
    for table in made.iterdir():
        (folder / table.name).write_bytes(next(table.glob("part-*")).read_bytes())
    return str(folder)


def test_content_ingest(spark, tables, tmp_path):
    rows = jobs.incremental_content_ingest(spark, tables, str(tmp_path / "run")).collect()
    assert sorted((r.external_content_id, r.title, r.total_views) for r in rows) == [("v1", "title 1", 1), ("v2", "title 2", 2)]


def test_latest_accounts(spark, tables, tmp_path):
    rows = jobs.stream_account_latest(spark, tables, str(tmp_path / "run")).collect()
    assert [(r.external_account_id, r.followers_count, r.files_seen) for r in rows] == [("UC1", 2, 2)]


def test_keyword_counts(spark, tables, tmp_path):
    rows = jobs.stream_keyword_counts(spark, tables, str(tmp_path / "run")).collect()
    assert sorted((r.dt, r.keyword, r.frequency) for r in rows) == [(DAY, "no1", 1), (DAY, "no2", 1), (DAY, "tea", 2)]
