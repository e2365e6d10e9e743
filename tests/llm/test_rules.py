from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creatorlens.llm import jobs, rules

WS = " \t\n\r\x0b\x0c"


def slow_counts(text):
    text = text or ""
    words = text.encode().split()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if x.strip(WS)]
    return (len(words), sum(c not in WS for c in text), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_counts_match_their_definition(spark, small):
    texts = ["", "a b c d e a b c d e", "x " * 40, "a\nb\n\na\n \na ", "ü#é* 日本|", "a b c d e f a b c d e", "\x1c a\xa0b", "A\x00 A"]
    texts += [r.text for r in jobs.table(spark, small, "documents").limit(80).collect() if r.text]
    found = rules.measure_texts(texts)
    assert list(found[rules.COUNTS[:5]].itertuples(index=False, name=None)) == [slow_counts(t) for t in texts]


def test_binomial_tail():
    assert rules.tail_probability(0, 100, 0.05) == pytest.approx(0.95**100)
    assert rules.tail_probability(1, 3, 0.5) == pytest.approx(0.5)
    assert rules.tail_probability(50, 50, 0.1) == pytest.approx(1)


def test_applied_cutoffs_reject_what_was_tested(monkeypatch):
    """Every rule and level: the cutoff that comes out rejects exactly the documents that the level counts."""
    values = np.linspace(-4, 21, 5001)
    for number, (rule, cuts) in enumerate(rules.RULES.items()):
        reached = sum((values > cut).astype(int) for cut in cuts)
        for level in range(1, len(cuts) + 1):
            setting = np.array([len(c) + 1 for c in rules.RULES.values()])
            setting[number] = level
            monkeypatch.setattr(rules, "cutoff_path", lambda *_: [setting])
            counted = pd.DataFrame({"stratum": "en", "half": [0, 1], "levels": [[0] * len(rules.RULES)] * 2, "good": 1000, "bad": 0})
            found = rules.select_cutoffs(counted, 0.01, 0.05)
            assert found["rule"].tolist() == [rule]
            assert ((values > found["cutoff"][0]) == (reached >= level)).all()


def labelled(spark, good, junk):
    """Made-up texts: good ones are plain, and in the given number of them and in all junk every word ends in a symbol."""
    plain = lambda i: " ".join(f"w{i * 31 + k}ord" for k in range(30))
    rows = [(i, plain(i).replace(" ", "& ") if i < good else plain(i), "en", 1) for i in range(1500)]
    rows += [(2000 + i, plain(i).replace(" ", "& "), "en", 0) for i in range(junk)]
    rows += [(4000 + i, plain(i).replace(" ", "& "), "xx", None) for i in range(5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_cutoffs_reject_only_at_the_allowed_risk(spark):
    rows = labelled(spark, 0, 200)
    judged = {r.doc_id: r for r in rules.judge(rows.drop("quality"), rows.select("doc_id", "quality")).collect()}
    assert all(judged[i].kept for i in range(1500)) and not any(judged[2000 + i].kept for i in range(200))
    # No labels in this language: nothing is proven safe, so nothing is rejected.
    assert all(judged[4000 + i].kept for i in range(5))
    rows = labelled(spark, 60, 200)
    judged = rules.judge(rows.drop("quality"), rows.select("doc_id", "quality"))
    assert judged.where("not kept").count() == 0


def test_rules_together_keep_to_the_risk(spark):
    """Made-up texts: four kinds of junk, and 0.3% of the good ones look like each kind."""
    plain = lambda i: " ".join(f"w{i * 31 + k}ord" for k in range(30))
    kinds = [lambda t: t.replace(" ", "& "), str.upper, lambda t: t.replace(" ", "! "), lambda t: t.replace("ord", "ord" * 8)]
    rows = [(i, kinds[i % 1000 // 3](plain(i)) if i % 1000 < 12 else plain(i), "en", 1) for i in range(6000)]
    rows += [(10_000 + i, kinds[i % 4](plain(i)), "en", 0) for i in range(2400)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = rules.judge(rows.drop("quality"), rows.select("doc_id", "quality")).where("not kept")
    assert judged.where("doc_id < 10000").count() <= 60
    # Three kinds of junk can go at this risk, not all four.
    assert judged.where("doc_id >= 10000").count() >= 1200


def test_copies_of_a_text_count_once(spark):
    """Made-up texts: 200 copies of each of a few good texts prove nothing."""
    plain = lambda i: " ".join(f"w{i * 31 + k}ord" for k in range(30))
    rows = [(i, plain(i % 8), "en", 1) for i in range(1600)] + [(2000 + i, plain(i).replace(" ", "& "), "en", 0) for i in range(200)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    assert rules.judge(rows.drop("quality"), rows.select("doc_id", "quality")).where("not kept").count() == 0


def test_odd_rows(docs, spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, None), (99, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        judged = {r.doc_id: r.kept for r in rules.judge(docs, known).collect()}
        assert judged == {1: True, 2: True, 3: True, 10: False} | dict.fromkeys(range(4, 10), False)
    kept = rules.keep_good(docs.unionByName(docs.where("doc_id = 1")), labels)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 1, 2, 3]
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.text for r in rules.keep_good(unnamed, labels).collect()) == sorted(r.text for r in docs.where("doc_id < 4").collect())
    assert rules.judge(docs.limit(0), labels).count() == 0
