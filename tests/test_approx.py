"""The approximate keyword ranking meets its error bound against exact counts."""

from pyspark.sql import functions as F

from creatorlens.operators.files import content_files
from creatorlens.plans.approx import keyword_trend_approx
from creatorlens.sources.tables import Tables
from tests.conftest import data_dir


def _check(spark, raw, platform, k):
    got = keyword_trend_approx(raw, platform, k=k).collect()
    files = content_files(raw.filter(F.col("platform") == platform), None, None, ["tags"])
    occ = (files.select(F.explode("tags").alias("kw"))
           .filter(F.col("kw").isNotNull() & (F.length("kw") >= 2)))
    exact = {r["kw"]: r["n"] for r in occ.groupBy("kw").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    freqs = sorted(exact.values(), reverse=True)
    t = freqs[9] if len(freqs) >= 10 else 0
    eps = n / (k + 1)
    assert len(got) <= 10
    assert [r["keyword_rank"] for r in got] == list(range(1, len(got) + 1))
    present = {r["keyword"] for r in got}
    for r in got:
        f = exact[r["keyword"]]
        assert f <= r["frequency"] <= f + eps
        assert f >= t - eps
    for kw, f in exact.items():
        if f > t + eps:
            assert kw in present


def test_bound_holds_with_small_summaries(spark):
    raw = Tables(spark, data_dir("sf0.01")).raw_content.repartition(6)
    for k in (5, 20, 1000):
        _check(spark, raw, "youtube", k)
        _check(spark, raw, "instagram", k)
