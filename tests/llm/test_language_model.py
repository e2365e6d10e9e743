from collections import Counter
from math import log

import pytest

from creatorlens.llm import jobs, language_model


def slow_scores(texts, order=3):
    """``n_words, n_backed_off, log_score`` by key, from plain counts."""
    words = {k: [None, *(t or "").split()] if (t or "").split() else [] for k, t in texts}
    grams = {k: Counter(tuple(text[i:i + n]) for n in range(1, order + 1) for i in range(len(text) - n + 1))
             for k, text in words.items()}
    everywhere = Counter()
    for own in grams.values():
        everywhere.update(own)
    all_words = sum(max(len(text) - 1, 0) for text in words.values())
    found = {}
    for k, text in words.items():
        score, backed = 0.0, 0
        for i in range(1, len(text)):
            steps = 0
            for n in range(min(order, i + 1), 1, -1):
                gram = tuple(text[i - n + 1:i + 1])
                if rest := everywhere[gram] - grams[k][gram]:
                    score += log(rest / (everywhere[gram[:-1]] - grams[k][gram[:-1]]))
                    break
                steps += 1
            else:
                score += log(everywhere[text[i],] / all_words)
            score += steps * log(language_model.BACKOFF)
            backed += steps > 0
        found[k] = (max(len(text) - 1, 0), backed, score)
    return found


def check(rows, want):
    assert len(rows) == len(want)
    for r in rows:
        assert (r.n_words, r.n_backed_off) == want[r.doc_id][:2]
        assert r.log_score == pytest.approx(want[r.doc_id][2])
        assert (r.mean_log_score is None) == (r.n_words == 0)


@pytest.mark.parametrize(("order", "passes", "part_grams"), [(1, 1, 10**6), (2, 2, 10**6), (3, 3, 200), (4, 1, 5000)])
def test_scores_match_plain_counts(docs, order, passes, part_grams):
    want = slow_scores([(r.doc_id, r.text) for r in docs.collect()], order)
    check(language_model.score(docs.repartition(3), order, passes, part_grams=part_grams).collect(), want)


def test_a_small_corpus(spark, small):
    texts = [(r.doc_id, r.text) for r in jobs.table(spark, small, "documents").collect()]
    check(jobs.language_model_scores(spark, small).collect(), slow_scores(texts))


def test_longer_evidence_beats_pairs(spark):
    # Every pair of the last text is common, but no other text has its triples.
    texts = ["a b c", "a b c", "b d a", "b d a", "x b d", "a b d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    backed = {r.doc_id: r.n_backed_off for r in language_model.score(docs).collect()}
    assert backed[0] == 0 and backed[5] == 1


def test_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b c"), (None, None), (2, " ")], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_backed_off) for r in language_model.score(docs).collect()}
    assert found == {1: (4, 0), None: (3, 1), 2: (0, 0)}


def test_empty_table(docs):
    assert language_model.score(docs.limit(0)).count() == 0
