"""Similar contents against a brute-force pair search on generated rows with
a hot group, repeated durations, null durations, null followers and ties."""

import datetime as dt
import random

from creatorlens.plans.stored import similar_content
from creatorlens.sources.schemas import CONTENT, PLATFORM_ACCOUNT


def make_rows(spark, seed=7, n=600):
    rnd = random.Random(seed)
    accounts = []
    for a in range(1, 31):
        cat = None if a % 10 == 0 else (1 if a <= 20 else 2)  # category 1 is the hot group
        accounts.append((a, a, "YOUTUBE", f"e{a}", f"n{a}", "u", None, cat, None, False, None,
                         dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)))
    content = []
    for c in range(1, n + 1):
        dur = None if c % 13 == 0 else rnd.choice([60, 60, 60, 300, 359, 360, 361, 900, 1200, 4000])
        pub = None if c % 17 == 0 else dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randint(0, 50))
        content.append((c, rnd.randint(1, 30), "YOUTUBE", rnd.choice(["VIDEO_LONG", "VIDEO_SHORT"]),
                        f"x{c}", "t", None, dur, None, "u", pub, "[]", 1, 1, 1, dt.datetime(2025, 1, 1),
                        dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)))
    history = []
    for a in range(1, 31):
        if a % 7 == 0:
            continue  # accounts without insight history are never candidates
        for d in range(3):
            followers = None if a % 11 == 0 else rnd.choice([100, 200, 200, 500])
            history.append((a, dt.date(2025, 1, 1) + dt.timedelta(days=d), followers))
    return (spark.createDataFrame(content, CONTENT), spark.createDataFrame(accounts, PLATFORM_ACCOUNT),
            spark.createDataFrame(history, "platform_account_id long, snapshot_date date, total_followers long")
            .selectExpr("*", "0L AS total_views", "0L AS total_contents", "0L AS total_likes",
                        "0L AS total_comments", "0.0D AS like_score"))


def brute(content, accounts, history):
    cat = {a[0]: a[7] for a in accounts}
    latest = {}
    for a, d, f in history:
        if a not in latest or d > latest[a][0]:
            latest[a] = (d, f)
    out = {}
    for b in content:
        bc = cat.get(b[1])
        if bc is None:
            continue
        bd = b[7] if b[7] is not None else 0
        cands = []
        for c in content:
            if c[0] == b[0] or c[2] != b[2] or c[3] != b[3] or cat.get(c[1]) != bc or c[1] not in latest:
                continue
            if c[7] is not None and not (bd - 300 <= c[7] <= bd + 300):
                continue
            f = latest[c[1]][1]
            p = c[10]
            cands.append(((f is None, -(f or 0), p is None, -(p.timestamp() if p else 0), c[0]), c[0]))
        cands.sort()
        for i, (_, cid) in enumerate(cands[:3]):
            out[(b[0], i + 1)] = cid
    return out


def test_similar_matches_brute_force(spark):
    content, accounts, history = make_rows(spark)
    got = {(r["content_id"], r["similar_rank"]): r["similar_content_id"]
           for r in similar_content(content, accounts, history).collect()}
    want = brute(content.collect(), accounts.collect(),
                 [(r[0], r[1], r[2]) for r in history.collect()])
    assert got == want
