"""Column rules checked on small hand-made frames, against plain-Python versions."""

import json
import re

import pytest
from pyspark.sql import functions as F

from creatorlens.functions.parse import iso_duration_seconds, post_timestamp, safe_count
from creatorlens.functions.scores import like_score, like_score_capped
from creatorlens.functions.text import (
    DEFAULT_POST_TITLE,
    hashtags,
    parse_tag_list,
    post_title,
    strip_hashtags,
    tag_list_json,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_duration(spark):
    cases = {"PT1H2M3S": 3723, "PT45S": 45, "P1DT0H1M0S": 86460, "PT1.9S": 1, "P2D": 172800,
             "-PT5M": -300, "PT": None, "P": None, "abc": None, "": None, None: None,
             "pt1h": None, "P1DT": None, "PT1H2M3.S": None, "PT99999999999999H": None}
    got = one_col(spark, list(cases), iso_duration_seconds)
    assert got == list(cases.values())


def test_safe_count(spark):
    cases = {"12": 12, "": 0, "x": 0, " 12": 0, "12 ": 0, "+7": 7, "-3": -3, None: 0,
             "99999999999999999999": 0, "007": 7}
    assert one_col(spark, list(cases), safe_count) == list(cases.values())


def test_hashtags(spark):
    cases = {"#a #b": ["a", "b"], "##a": ["a"], "#a#b": ["a", "b"], "": [], None: [],
             "x #한글 y #a\tb #Up": ["한글", "a", "Up"], "#": []}
    assert one_col(spark, list(cases), hashtags) == list(cases.values())


def _py_strip(text, tags):
    # Word characters as Java's \b sees them: Unicode letters, digits and '_'.
    s = text or ""
    for t in tags or []:
        if t is None:
            continue
        s = re.sub("#" + re.escape(t) + r"\b", "", s)
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ")


@pytest.mark.parametrize("caption,tags", [
    ("맛집 #맛집 최고 #food\n#foodie", ["맛집", "food"]),
    ("#a.b #a", ["a"]),
    ("end #tag", ["tag"]),
    (None, ["x"]),
    ("  keep   spaces  ", None),
    ("#x #x #x_y", ["x", None]),
    ("emoji #😀 after", ["😀"]),
    ("#a+b", ["a+b"]),
])
def test_strip_hashtags(spark, caption, tags):
    df = spark.createDataFrame([(caption, tags)], "c string, t array<string>")
    got = df.select(strip_hashtags(F.col("c"), F.col("t"))).first()[0]
    assert got == _py_strip(caption, tags)


def test_post_title(spark):
    long = "가" * 60
    cases = {"": DEFAULT_POST_TITLE, "short": "short", long: "가" * 50 + "...", "a" * 50: "a" * 50}
    assert one_col(spark, list(cases), post_title) == list(cases.values())


def test_tag_json_round_trip(spark):
    cases = ['["a", "b"]', "[]", '["a", ', None, "", "[1, 2]", '"a"', '["q\\"x", "한"]',
             '{"a": 1}', '["a", null]', ' [ "x" ] ']
    df = spark.createDataFrame([(c,) for c in cases], "j string")
    rows = df.select(parse_tag_list(F.col("j")).alias("t")).select(
        "t", tag_list_json(F.col("t")).alias("out")).collect()
    for c, r in zip(cases, rows):
        try:
            want = json.loads(c)
            if not isinstance(want, list) or not all(isinstance(x, str) for x in want):
                want = []
        except (TypeError, ValueError):
            want = []
        assert r["t"] == want, c
        assert json.loads(r["out"]) == want
        assert r["out"] == json.dumps(want, ensure_ascii=False, separators=(",", ":"))


def test_post_timestamp(spark):
    got = one_col(spark, ["2025-01-02T03:04:05.678Z", "2025-01-02T03:04:05Z", "x", None],
                  post_timestamp)
    assert str(got[0]) == "2025-01-02 03:04:05.678000"
    assert got[1:] == [None, None, None]


def test_scores(spark):
    df = spark.createDataFrame([(0, 0, 0), (1, 0, 1000), (200, 0, 1000), (1, 1, 10), (-5, 0, 100),
                                (1005, 0, 1000000)], "l long, c long, v long")
    s = [r[0] for r in df.select(like_score(F.col("l"), F.col("c"), F.col("v"))).collect()]
    assert s == [0.0, 1.0, 100.0, 100.0, 0.0, 1.01]
    s = [r[0] for r in df.select(like_score_capped(F.col("l"), F.col("c"), F.col("v"))).collect()]
    assert s == [0.0, 0.1, 20.0, 20.0, 0.0, 0.1]


def test_normalize_profile_rules(spark):
    from creatorlens.plans.normalize import DEFAULT_CATEGORY, normalize_profile
    from creatorlens.sources.schemas import CATEGORY_TYPE, PLATFORM_ACCOUNT, PROFILE_PAYLOAD
    import datetime as dt
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    # Made-up profiles.
    profiles = spark.createDataFrame([
        ("111", t0, " ", None, None, "u", None, 1, 5, "pic", False, None),
        ("222", t0, "old", None, None, "u", 7, 1, None, None, False, None),
        ("222", t1, "name", None, None, "u", 8, 1, None, None, False, None),
    ], PROFILE_PAYLOAD)
    accounts = spark.createDataFrame([(1, 1, "INSTAGRAM", "222", "name", "u", None, 3, None, False, None, t0, t0)],
                                     PLATFORM_ACCOUNT)
    found = normalize_profile(profiles, accounts, spark.createDataFrame([(3, "푸드")], CATEGORY_TYPE))
    rows = {r["external_account_id"]: tuple(r)[1:6] for r in found.collect()}
    assert rows == {"111": ("111", DEFAULT_CATEGORY, "u", 0, 5), "222": ("name", "푸드", "u", 8, 0)}


def test_texts_with_a_trailing_line_break_are_not_numbers_or_times(spark):
    from creatorlens.functions import parse

    row = spark.createDataFrame([("12\n", "PT45S\n", "2025-01-01T10:00:00.000Z\n")], "n string, d string, t string")
    found = row.select(parse.safe_count(row.n), parse.iso_duration_seconds(row.d), parse.post_timestamp(row.t)).first()
    assert tuple(found) == (0, None, None)


def test_hashtag_boundary_sees_unicode_letters(spark):
    from creatorlens.functions import text

    rows = [("#맛집 추천", "추천"), ("#맛집들 추천", "#맛집들 추천"), ("a #맛집́ b", "a ́ b")]
    table = spark.createDataFrame([(t, ["맛집"]) for t, _ in rows], "t string, tags array<string>")
    assert [r[0] for r in table.select(text.strip_hashtags(table.t, table.tags)).collect()] == [want for _, want in rows]
