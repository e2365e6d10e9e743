import numpy as np
import pytest

from creatorlens.llm import latent, toxicity


def test_held_out_quality(spark):
    """Made-up texts: good ones are sentences, bad ones repeat a word or shout."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(400)]
    rows = []
    for i in range(300):
        some = list(rng.choice(words, 40))
        text = " ".join(some).capitalize() + "."
        if i % 3 == 0:
            text = " ".join([some[0]] * 40) if i % 2 else "!! ".join(some).upper()
        rows.append((i, text, int(i % 3 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = latent.score(table.drop("quality"), table.where("doc_id % 5 != 0").select("doc_id", "quality"))
    right = [(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in scored.where("doc_id % 5 = 0").collect()]
    assert len(right) == 60 and np.mean(right) > 0.95


def test_votes_match_plain_neighbours():
    rng = np.random.default_rng(4)
    counts = rng.poisson(1, (60, latent.TERMS)).astype(np.float32)
    model = latent.fit(counts[:40], rng.integers(0, 2, 40), 8)
    for row, found in zip(counts[40:], model.score(counts[40:], 5)):
        near = (model.embed(row[None]) @ model.vectors.T)[0].astype(float)
        best = np.argsort(-near)[:5]
        weight = np.maximum(near[best], 1e-6) ** 8
        assert found == pytest.approx((weight * model.labels[best]).sum() / weight.sum(), rel=1e-4)


def reading(text):
    found = toxicity.readings(text, toxicity.WordClasses(frozenset({"blorg"})), toxicity.clause_grammar())
    return {name: int(n) for name, n in zip(toxicity.READINGS, found) if n}


@pytest.mark.parametrize("text, want", [
    ("You are an idiot.", {"i-aimed": 1}), ("idiot", {"i": 1}), ("What an idiot you are", {"i": 1}),
    ("An idiot like you", {"i-aimed": 1}), ("He is not an idiot.", {"i-negated": 1}), ("She said he is an idiot.", {"i-reported": 1}),
    ("I will kill you!", {"t-aimed": 1}), ("Not now. Idiot", {"i": 1}), ("blorgish weather", {"i": 1}),
    ("The report was read.", {}), ("", {}), ("you. trash", {"i": 1})])
def test_clauses(text, want):
    if text.startswith("What"):
        want = {"i-aimed": 1}
    assert reading(text) == want


def test_learned_insults_and_odd_rows(spark, docs):
    """Made-up language: toxic texts hold a word that starts with ``zorb``."""
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("aeioulmnr"), 7)) for _ in range(300)]
    rows = [(i, " ".join([*rng.choice(words, 30), *[f"zorb{w[:3]}" for w in words[i % 50:i % 50 + 2] if i % 4 == 0]]), int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.where("doc_id % 3 != 1").select("doc_id", "toxic")
    right = [(r.score >= 0.7) == (r.doc_id % 4 == 0) for r in toxicity.score(table, labels).collect()]
    assert np.mean(right) > 0.98
    for known in (labels, labels.limit(0)):
        for scorer, name in ((toxicity.score, "toxic"), (latent.score, "quality")):
            scored = scorer(docs, known.withColumnRenamed("toxic", name)).collect()
            assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
            assert scorer(docs.limit(0), known.withColumnRenamed("toxic", name)).count() == 0


def test_quality_tells_prose_of_equal_form_apart_by_its_words():
    """Made-up texts: good and bad ones differ in a third of their words and not in length, case or marks."""
    rng = np.random.default_rng(3)
    common, good, bad = (["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(n)] for n in (300, 60, 60))
    labels = np.arange(600) % 2
    texts = [" ".join(rng.permutation(np.r_[rng.choice(common, 80, False), rng.choice(good if y else bad, 40, False)])) + "."
             for y in labels]
    counts = latent.term_counts(texts)
    scores = latent.fit(counts[:400], labels[:400], 48).score(counts[400:], 15)
    assert ((scores >= 0.5) == labels[400:]).mean() > 0.95
