"""Related-category trends against a plain-Python computation over the tables."""

import datetime as dt

from creatorlens import jobs
from creatorlens.sources.tables import Tables
from tests.conftest import data_dir


def test_related_categories_match_python(spark):
    folder = data_dir("sf0.01")
    day = dt.date(2025, 12, 31)
    got = jobs.related_category_trends(spark, folder, "youtube", "푸드", day).collect()
    t = Tables(spark, folder)
    files = {r["source_file"]: r for r in t.raw_content.filter("platform = 'youtube'").collect()}
    latest = {}
    for a in t.raw_account.filter("platform = 'youtube' AND account_nickname IS NOT NULL").collect():
        k = (a["dt"], a["account_nickname"])
        if k not in latest or (a["crawled_at"], a["source_file"]) > latest[k][0]:
            latest[k] = ((a["crawled_at"], a["source_file"]), a["category_name"])
    start, before = day - dt.timedelta(days=6), day - dt.timedelta(days=13)
    tags, trend = {}, {}
    for f in files.values():
        if not (before <= f["dt"] <= day) or f["account_nickname"] is None:
            continue
        cat = latest.get((f["dt"], f["account_nickname"]), (None, None))[1]
        if cat is None:
            continue
        cur = f["dt"] >= start
        tr = trend.setdefault(cat, [0, 0, 0, 0])
        tr[0 if cur else 1] += f["views_count"] or 0
        tr[2 if cur else 3] += 1
        if cur:
            tags.setdefault(cat, set()).update(x for x in (f["tags"] or []) if x is not None and len(x) >= 2)
    own = tags.get("푸드", set())
    scored = []
    for cat, ts in tags.items():
        if cat == "푸드" or not (ts & own):
            continue
        scored.append((-round(len(ts & own) / len(own), 4), -len(ts & own), cat))
    scored.sort()
    want = [(c, -s, *trend[c]) for _, s, c in scored]
    assert [(r.related_category, r.shared_tags, r.current_views, r.previous_views, r.current_contents,
             r.previous_contents) for r in got] == want
    assert [r.related_rank for r in got] == list(range(1, len(got) + 1))
