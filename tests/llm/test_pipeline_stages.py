import pytest
from pyspark.sql import functions as F

from creatorlens.llm import jobs, mixing, rules, secrets, simhash

STAGES = {
    "rules": lambda docs, labels: rules.keep_good(docs, labels),
    "near copies": lambda docs, labels: simhash.keep_one(docs, 3, 2),
    "secrets": lambda docs, labels: secrets.redact(docs),
    "mix": lambda docs, labels: mixing.take(docs),
}
# Names that the operators use for columns of their own.
NAMES = ["key", "doc", "digest", "text_hash", "counts", "stratum", "n_words", "suspect", "secrets", "secret", "place", "size",
         "mix_copies", "mix_target", "mix_source", "fingerprint", "component_id", "repeated", "_key", "_text", "_secrets"]


@pytest.mark.parametrize("stage", STAGES)
def test_other_columns_pass_unchanged(spark, docs, stage):
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    more = docs.select("doc_id", "text", "lang", "source", "n_chars", *[F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in NAMES])
    found = STAGES[stage](more, labels)
    assert found.columns == more.columns
    rows = found.collect()
    assert rows and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in NAMES)
    plain = STAGES[stage](docs.drop("key"), labels)
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in plain.collect())
    assert STAGES[stage](more.limit(0), labels).count() == 0


def test_rules_on_a_table(spark, small):
    """Rejected and kept documents against their labels, and the stage against the verdicts."""
    documents, labels = jobs.table(spark, small, "documents"), jobs.table(spark, small, "labels")
    judged = jobs.quality_rules(spark, small)
    good = judged.join(labels.where("quality = 1"), "doc_id")
    assert good.where("not kept and not base_failed").count() <= 0.02 * good.count()
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert {r.doc_id for r in rules.keep_good(documents, labels).collect()} == kept
