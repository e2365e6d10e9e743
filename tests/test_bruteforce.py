"""Jobs without reference SQL against plain-Python versions over whole tables."""

import json
import math
import re

import pytest

from creatorlens import jobs
from creatorlens.functions.text import DEFAULT_POST_TITLE
from creatorlens.sources.tables import Tables
from tests.conftest import data_dir

SIZES = ["sf0.001", "sf0.01"]


def clean(caption, tags):
    s = caption or ""
    for t in tags or []:
        if t is not None:
            s = re.sub("#" + re.escape(t) + r"\b", "", s)
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ")


def title(c):
    first = c.split("\n")[0].strip(" ")
    if first == "":
        return DEFAULT_POST_TITLE
    return first[:50] + "..." if len(first) > 50 else first


def ts_key(r):
    return (r["id"], r["fetched_at"])


@pytest.mark.parametrize("size", SIZES)
def test_strip_hashtags_and_titles(spark, size):
    folder = data_dir(size)
    posts = {ts_key(r): r for r in Tables(spark, folder).post_payload.collect()}
    cleaned = {ts_key(r): r["clean_caption"] for r in jobs.strip_hashtags(spark, folder).collect()}
    titles = {ts_key(r): r["title"] for r in jobs.post_titles(spark, folder).collect()}
    assert set(cleaned) == set(posts) == set(titles)
    for k, p in posts.items():
        want = clean(p["caption"], p["hashtags"])
        assert cleaned[k] == want
        assert titles[k] == title(want)


@pytest.mark.parametrize("size", SIZES)
def test_normalize_post(spark, size):
    folder = data_dir(size)
    posts = Tables(spark, folder).post_payload.collect()
    got = jobs.normalize_post(spark, folder).collect()
    assert len(got) == len(posts)
    by_id = {}
    for r in got:
        by_id.setdefault(r["external_content_id"], []).append(r)
    ts = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    for p in posts:
        cands = by_id[p["id"]]
        desc = clean(p["caption"], p["hashtags"])
        vv, vp = p["video_view_count"], p["video_play_count"]
        views = (vp or 0) if (vv is None or vv == 0) else vv
        dur = None if p["video_duration"] is None else int(math.floor(p["video_duration"] + 0.5))
        pub = p["timestamp"] if p["timestamp"] and ts.match(p["timestamp"]) else None
        want = (p["owner_username"], "POST" if p["type"] == "Sidecar" else "VIDEO_SHORT", title(desc),
                desc, dur, p["url"], views, p["likes_count"] or 0, p["comments_count"] or 0,
                list(p["hashtags"] or []))
        matches = [r for r in cands if (r["account_nickname"], r["content_type"], r["title"],
                                        r["description"], r["duration_seconds"], r["content_url"],
                                        r["views_count"], r["likes_count"], r["comments_count"],
                                        list(r["tags"])) == want]
        assert matches, (p["id"], want)
        if pub is None:
            assert any(r["published_at"] is None for r in matches)
        else:
            assert any(r["published_at"] is not None
                       and r["published_at"].strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z" == pub
                       for r in matches)


@pytest.mark.parametrize("size", SIZES)
def test_tags_json_round_trip(spark, size):
    folder = data_dir(size)
    stored = {r["content_id"]: r["tags_json"] for r in Tables(spark, folder).content.collect()}
    got = {r["content_id"]: r for r in jobs.content_tags_parse(spark, folder).collect()}
    assert set(got) == set(stored)
    for cid, text in stored.items():
        try:
            want = json.loads(text)
            if not isinstance(want, list) or not all(isinstance(x, str) for x in want):
                want = []
        except (TypeError, ValueError):
            want = []
        assert got[cid]["tags"] == want
        assert json.loads(got[cid]["tags_json_out"]) == want


def test_contents_for_crawled_keys(spark):
    from pyspark.sql import functions as F

    from creatorlens.plans.stored import account_content_ids, contents_for_keys
    t = Tables(spark, data_dir("sf0.001"))
    keys = t.raw_content.select(F.upper("platform").alias("platform_type_id"), "external_content_id")
    got = sorted(r.content_id for r in contents_for_keys(t.content, keys).collect())
    wanted_keys = {(r.platform_type_id, r.external_content_id) for r in keys.collect()}
    want = sorted(r.content_id for r in t.content.collect()
                  if (r.platform_type_id, r.external_content_id) in wanted_keys)
    assert got == want and got
    some = t.content.first().platform_account_id
    assert sorted(r.content_id for r in account_content_ids(t.content, some).collect()) == sorted(
        r.content_id for r in t.content.collect() if r.platform_account_id == some)
