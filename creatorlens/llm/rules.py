"""Quality rules with risk-controlled cutoffs.

Documents are measured (symbols, repeated lines, repeated words, case, word
length) and rejected when a measure lies beyond its cutoff.  The cutoffs are
not set by hand.  In each language, one half of the labelled documents orders
the cutoffs of all rules into a path that rejects more and more, taking the steps
first that lose the fewest good documents; each step must remove GOOD_WEIGHT bad
documents for each good one.  The other half, which had no say in the path, tests
it from the lenient end and stops before the first point where the share of good
documents that all rules reject together may exceed the allowed risk, by an exact
binomial test.  Testing in a fixed order and stopping at the first failure holds
the error of all tests of a language at ``delta``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.staging import chunks, numbered, staged

WINDOW = 5
# Bad documents that a rule must remove for each good one it loses.
GOOD_WEIGHT = 10
SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper_words", "n_distinct_words", "n_marks"]

# Cutoffs of each rule from lenient to strict; a document beyond a cutoff is rejected.
# "Low" rules hold the negated measure, so that beyond always means above.
RULES = {
    "symbols_per_word": [3.0, 2.0, 1.0, 0.5, 0.3, 0.2, 0.1],
    "repeated_word_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
    "repeated_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "upper_word_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.3],
    "marks_per_word": [3.0, 2.0, 1.5, 1.0, 0.7, 0.5],
    "mean_word_chars": [20.0, 15.0, 12.0, 10.0, 9.0, 8.0],
    "short_words": [-1.5, -2.0, -2.5, -3.0, -3.5],
    "few_distinct_words": [-0.02, -0.05, -0.1, -0.2, -0.3],
}


def repeated_window_words(codes: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Words of each document that lie in a window found twice or more in it.

    ``codes`` numbers the words and ``doc`` the documents of a run of texts.
    """
    n = len(codes) - WINDOW + 1
    if n < 1:
        return np.zeros(n_docs, np.int64)
    inside = np.flatnonzero(doc[:n] == doc[WINDOW - 1:])
    # Number the windows exactly, one more word at a time.
    window = doc[inside].astype(np.int64)
    for k in range(WINDOW):
        window = pd.factorize(window * (int(codes.max()) + 1) + codes[inside + k])[0].astype(np.int64)
    again = inside[np.bincount(window)[window] > 1] if len(inside) else inside
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return np.bincount(doc[np.cumsum(edges[:-1]) > 0], minlength=n_docs)


def measure_texts(texts: list[str]) -> pd.DataFrame:
    """The counts of each text."""
    split = [t.encode("utf-8", "replace").split() for t in texts]
    n_words = np.array([len(w) for w in split], np.int64)
    words = [w for text in split for w in text]
    codes = numbered(words)[0]
    doc = np.repeat(np.arange(len(texts)), n_words)
    lines = [[x for x in t.split("\n") if x.strip(SPACES)] for t in texts]
    upper = np.fromiter((w.isupper() for w in words), bool, len(words))
    per_doc = pd.factorize(doc * (len(words) + 1) + codes)[1] // (len(words) + 1)
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": [len(t) - sum(t.count(c) for c in SPACES) for t in texts],
        "n_symbols": [sum(t.count(c) for c in SYMBOLS) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": repeated_window_words(codes, doc, len(texts)),
        "n_lines": [len(x) for x in lines],
        "n_upper_words": np.bincount(doc[upper], minlength=len(texts)),
        "n_distinct_words": np.bincount(per_doc.astype(np.int64), minlength=len(texts)),
        "n_marks": [t.count("!") + t.count("?") for t in texts],
    }).astype("int64")


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", whole: bool = False) -> DataFrame:
    """``key``, ``stratum``, a hash of the text and the counts of every document, stored.

    A null text counts as empty and a null stratum as the empty one.  With
    ``whole`` the document itself comes along in the column ``doc``.
    """
    def count(texts: pd.Series) -> pd.DataFrame:
        given = texts.fillna("").tolist()
        return pd.concat([measure_texts(given[a:b]) for a, b in chunks(given)], ignore_index=True)

    # Called nondeterministic so that Spark does not measure again for each count.
    counts = F.pandas_udf(count, ", ".join(f"{c} bigint" for c in COUNTS)).asNondeterministic()
    carried = [F.struct("*").alias("doc")] if whole else []
    rows = docs.select(*carried, F.col(key).alias("key"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                       F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"), counts(text).alias("counts"))
    return staged(rows.select(*rows.columns[:-1], "counts.*"), "quality-measures")


def measures() -> dict:
    """The value that each rule compares with its cutoff, from the counts."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / lines,
        "upper_word_share": F.col("n_upper_words") / words,
        "marks_per_word": F.col("n_marks") / words,
        "mean_word_chars": F.col("word_chars") / words,
        "short_words": -F.col("word_chars") / words,
        # Long texts repeat their words anyway: measured against the square root of the length.
        "few_distinct_words": -F.col("n_distinct_words") / F.sqrt(words) / F.sqrt(F.least(words, F.lit(400))),
    }


def base_failed():
    """Documents no cutoff can save: too few words, or too many in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def tail_probability(hits: int, n: int, risk: float) -> float:
    """Chance of at most ``hits`` wrong rejections among ``n``, were the true share ``risk``."""
    k = np.arange(hits + 1)
    log_choose = np.array([math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in k])
    return float(min(1.0, np.exp(log_choose + k * math.log(risk) + (n - k) * math.log1p(-risk)).sum()))


def cutoff_path(levels: np.ndarray, good: np.ndarray, bad: np.ndarray, risk: float) -> list[np.ndarray]:
    """Settings of all rules, each rejecting what the one before rejects and more.

    A row of ``levels`` has, for each rule, how many of its cutoffs a document
    exceeds; ``good`` and ``bad`` count such documents.  A setting has the level
    from which each rule rejects.
    """
    setting = np.array([len(cuts) + 1 for cuts in RULES.values()])
    path, left = [], np.ones(len(levels), bool)
    while True:
        best = None
        for rule in range(len(setting)):
            for level in range(1, setting[rule]):
                hit = left & (levels[:, rule] >= level)
                lost, removed = int(good[hit].sum()), int(bad[hit].sum())
                # Of equal steps the most lenient one, which has the highest level.
                if removed > GOOD_WEIGHT * lost and (best is None or (-lost, removed, level) > best[0]):
                    best = (-lost, removed, level), rule, hit
        if best is None or good[~left | best[2]].sum() > risk * good.sum():
            return path
        (_, _, level), rule, hit = best
        setting = setting.copy()
        setting[rule] = level
        left = left & ~hit
        path.append(setting)


def select_cutoffs(counted: pd.DataFrame, risk: float, delta: float) -> pd.DataFrame:
    """The strictest safe cutoffs on the path of one stratum.

    ``counted`` has the number of good and bad documents of each half and each
    combination of levels.  No rule gets a cutoff if the first step fails.
    """
    halves = [(np.stack(part["levels"]), part["good"].to_numpy(), part["bad"].to_numpy())
              for _, part in counted.groupby("half")]
    chosen = None
    if len(halves) == 2:
        levels, good, _ = halves[1]
        for setting in cutoff_path(*halves[0], risk):
            if tail_probability(int(good[(levels >= setting).any(axis=1)].sum()), int(good.sum()), risk) > delta:
                break
            chosen = setting
    found = [] if chosen is None else [
        # Beyond ``level`` of its cutoffs means beyond the ``level`` strictest ones, which come last.
        (counted["stratum"].iloc[0], rule, cuts[-level]) for (rule, cuts), level in zip(RULES.items(), chosen) if level <= len(cuts)]
    return pd.DataFrame(found, columns=["stratum", "rule", "cutoff"])


def safe_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.01, delta: float = 0.05,
                 key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Cutoffs ``stratum, rule, cutoff`` that together reject at most ``risk`` of a stratum's good documents.

    Holds for all strata at once with probability ``1 - delta``, of which each gets
    an equal part.  Labels that are null are left out, and of a document's
    labels the lowest counts.  Documents of equal text count once, in one half, and as
    good if any of them is.  A stratum with too few
    good documents gets no cutoffs, so nothing of it is rejected on these rules: the
    half that tests needs about 300 at the default settings for one stratum, without
    a single wrong rejection, and 440 each for four.
    """
    judged = labels.groupBy(F.col(key).alias("key")).agg(F.min(label).alias("good")).where("good is not null")
    values = measures()
    levels = F.array(*[sum(((values[rule] > cut).cast("int") for cut in cuts), F.lit(0)) for rule, cuts in RULES.items()])
    counted = staged(measured.where(~base_failed()).join(judged, "key")
                     .groupBy("stratum", "text_hash").agg(F.max("good").alias("good"), F.min(levels).alias("levels"))
                     .groupBy("stratum", F.pmod("text_hash", F.lit(2)).alias("half"), "levels")
                     .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")), "quality-counts")
    share = delta / max(1, counted.select("stratum").distinct().count())
    return counted.groupBy("stratum").applyInPandas(
        lambda steps: select_cutoffs(steps, risk, share), "stratum string, rule string, cutoff double")


def cutoff_maps(cutoffs: DataFrame) -> DataFrame:
    """One row ``stratum, cutoffs`` for each stratum, stored."""
    entries = F.collect_list(F.struct("rule", "cutoff"))
    return staged(cutoffs.groupBy("stratum").agg(F.map_from_entries(entries).alias("cutoffs")), "quality-cutoffs")


def broken_rules():
    """The rules whose cutoff a document exceeds, from its counts and ``cutoffs``."""
    return F.array_compact(F.array(*[
        F.when(value > F.element_at("cutoffs", rule), F.lit(rule)) for rule, value in measures().items()]))


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.01, delta: float = 0.05, key: str = "doc_id",
          text: str = "text", stratum: str = "lang", label: str = "quality") -> DataFrame:
    """``key``, the counts, ``base_failed``, ``broken_rules`` and ``kept`` for every document.

    Null, empty and blank texts have no words and fail the base rules.  Rows
    that repeat a key are judged one by one.  An empty label table leaves only
    the base rules.
    """
    measured = measure(docs, key, text, stratum)
    cutoffs = cutoff_maps(safe_cutoffs(measured, labels, risk, delta, key, label))
    return (measured.join(cutoffs, "stratum", "left")
            .select(F.col("key").alias(key), *COUNTS, base_failed().alias("base_failed"), broken_rules().alias("broken_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def keep_good(docs: DataFrame, labels: DataFrame, risk: float = 0.01, delta: float = 0.05, key: str = "doc_id",
              text: str = "text", stratum: str = "lang", label: str = "quality") -> DataFrame:
    """The rows of ``docs`` that pass all rules.

    Every row is judged by its own text, so keys may be null or repeat; they
    only find the labels.  The documents are stored with their counts, so no text
    is measured twice or shuffled.
    """
    measured = measure(docs, key, text, stratum, whole=True)
    cutoffs = cutoff_maps(safe_cutoffs(measured.drop("doc"), labels, risk, delta, key, label))
    return (measured.join(cutoffs, "stratum", "left")
            .where(~base_failed() & (F.size(F.coalesce(broken_rules(), F.array().cast("array<string>"))) == 0))
            .select("doc.*"))
