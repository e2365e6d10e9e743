"""Toxicity scores from a weighted finite-state grammar.

Words are sorted into classes (insult, threat, target, negation, report) and
each clause runs through four small transducers, composed into one machine:

* negation mutes the insults and threats that follow it closely,
* reported speech marks everything later in the clause as quoted,
* targets raise an insult or threat aimed at somebody,
* the last one joins an insult with a target that follows it.

What comes out are matched readings of clauses, such as "insult at a target" or
"negated threat", not isolated words.  A logistic regression on labelled
documents weighs the readings.  Insults of other languages and of slang are
learned too: word beginnings that occur in toxic documents far more often than
chance allows.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.latent import sample_of
from creatorlens.llm.staging import staged

# Words and the marks that end a clause.
TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.;:!?\n]")

# Word lists to start from, by class.
INSULTS = "idiot moron stupid loser trash scum worthless pathetic disgusting clown imbecile dumb filth vermin"
THREATS = "kill hurt destroy murder beat stab shoot strangle burn"
TARGETS = "you your you're u they them he him she her du dich dir ihr tu te toi vous tú usted"
NEGATIONS = "not never no isn't aren't don't won't nobody nicht kein nie pas jamais nunca"
REPORTS = "said says wrote called claims claimed quoted reported according sagte dit dijo"

# Classes of words: insult, threat, target, negation, report, other.
OTHER = "o"
LEXICON = {word: mark for mark, words in
           (("i", INSULTS), ("t", THREATS), ("y", TARGETS), ("n", NEGATIONS), ("r", REPORTS)) for word in words.split()}

# Readings, each of an insult (i) or threat (t).
READINGS = [a + b for a in "it" for b in ("", "-negated", "-reported", "-aimed")]

MIN_STEM, MAX_STEM = 4, 9


@dataclass(frozen=True)
class Transducer:
    """Reads a symbol in a state, writes a symbol and goes to the next state.

    ``arcs[state, symbol]`` is ``(next state, output)``; without an arc the
    symbol is copied, and the state becomes ``rest[state]``.
    """

    arcs: dict
    rest: dict

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (self.rest.get(state, state), symbol))


def negation() -> Transducer:
    """Negation holds for the next three words."""
    arcs = {(s, "n"): (3, OTHER) for s in range(4)}
    arcs |= {(s, x): (s - 1, x + "-negated") for s in (1, 2, 3) for x in "it"}
    return Transducer(arcs, {3: 2, 2: 1, 1: 0})


def reported_speech() -> Transducer:
    """After a word of saying, the rest of the clause is quoted."""
    arcs = {(s, "r"): (1, OTHER) for s in (0, 1)}
    arcs |= {(1, x + y): (1, x + "-reported") for x in "it" for y in ("", "-negated")}
    return Transducer(arcs, {})


def target() -> Transducer:
    """Somebody named earlier in the clause is who a plain insult or threat is aimed at."""
    arcs = {(s, "y"): (1, "y") for s in (0, 1)} | {(1, x): (1, x + "-aimed") for x in "it"}
    return Transducer(arcs, {})


def late_target() -> Transducer:
    """A target within two words after a plain insult or threat turns it into an aimed one."""
    arcs = {(s, x): (2, x) for s in range(3) for x in "it"}
    arcs |= {(s, "y"): (0, "late") for s in (1, 2)}
    return Transducer(arcs, {2: 1, 1: 0})


class Grammar:
    """The composition of transducers, built as its states are met."""

    def __init__(self, parts: list[Transducer]) -> None:
        self.parts = parts
        self.arcs: dict = {}

    def read(self, symbols: str) -> list[str]:
        """What the machine writes for one clause."""
        state, written = (0,) * len(self.parts), []
        for symbol in symbols:
            if (arc := self.arcs.get((state, symbol))) is None:
                states, out = [], symbol
                for part, s in zip(self.parts, state):
                    s, out = part.step(s, out)
                    states.append(s)
                arc = self.arcs[state, symbol] = (tuple(states), out)
            state, out = arc
            if out != OTHER:
                written.append(out)
        return written


def clause_grammar() -> Grammar:
    return Grammar([negation(), reported_speech(), target(), late_target()])


def readings(text: str, classes: dict, grammar: Grammar) -> np.ndarray:
    """How often each reading occurs in a text; ``classes`` maps words to classes and finds new ones itself."""
    marks = "".join(map(classes.__getitem__, TOKEN.findall(text.lower())))
    counts = dict.fromkeys(READINGS, 0)
    if "i" in marks or "t" in marks:
        for clause in marks.split("."):
            if "i" in clause or "t" in clause:
                written = grammar.read(clause)
                for out, after in itertools.zip_longest(written, written[1:]):
                    if out in counts:
                        counts[out + "-aimed" if len(out) == 1 and after == "late" else out] += 1
    return np.array(list(counts.values()), float)


class WordClasses(dict):
    """The class of every word, looked up once a word: a listed word, a learned beginning, or other."""

    MOST = 500_000

    def __init__(self, stems: frozenset[str]) -> None:
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> str:
        if not word[0].isalpha():
            found = "."
        elif not (found := LEXICON.get(word)):
            found = "i" if any(word[:k] in self.stems for k in range(MIN_STEM, MAX_STEM + 1)) else OTHER
        if len(self) >= self.MOST:
            self.clear()
        self[word] = found
        return found


def word_stems(text: str) -> list[str]:
    """Beginnings of the words of a text, each once."""
    words = {w for w in TOKEN.findall(text.lower()) if len(w) >= MIN_STEM}
    return list({w[:k] for w in words for k in range(MIN_STEM, min(len(w), MAX_STEM) + 1)})


def learned_stems(known: DataFrame, chance: float = 1e-7, precision: float = 0.8) -> frozenset[str]:
    """Word beginnings that mark toxic documents.

    ``known`` has ``text, label``.  A beginning counts if it is toxic in at
    least the given share of its documents and so many toxic ones among them
    would come about by chance with a probability below ``chance``.  Copies of
    a text count once.  Beginnings that a shorter one covers are left out.
    """
    once = known.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("label").alias("label"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"].fillna(""), batch["label"]):
                yield pd.DataFrame({"stem": (stems := word_stems(text)), "label": [label] * len(stems)}).astype({"stem": str})

    base = once.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < base < 1:
        return frozenset()
    # So many toxic documents at least are beyond chance, whatever the beginning.
    least = math.ceil(math.log(chance) / math.log(base))
    found = (once.mapInPandas(split, "stem string, label int").groupBy("stem")
             .agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
             .where((F.col("toxic") >= least) & (F.col("toxic") >= precision * F.col("all")))
             .orderBy(F.desc("toxic"), F.length("stem"), "stem").limit(5000))
    stems: set[str] = set()
    for row in sorted(found.collect(), key=lambda r: len(r.stem)):
        if not any(row.stem[:k] in stems for k in range(MIN_STEM, len(row.stem))):
            stems.add(row.stem)
    return frozenset(stems)


# Weights of log1p(readings) and the offset when nothing can be learned: plain and aimed readings are toxic.
STARTING_WEIGHTS = np.array([3.0, 0.5, 0.5, 5.0] * 2 + [-3.0])


def fit_weights(counts: np.ndarray, labels: np.ndarray, strength: float = 0.02) -> np.ndarray:
    """Logistic regression by Newton's method, held near the starting weights."""
    x = np.c_[np.log1p(counts), np.ones(len(counts))]
    weights = STARTING_WEIGHTS.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + strength * (weights - STARTING_WEIGHTS)
        bend = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights - step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
    return weights


def score(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_labelled: int = 20_000,
          key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` and the number of each reading for every document.

    The score runs from 0 to 1 and is higher when label 1 is likelier.  At most
    ``most_labelled`` rows of ``labels`` are learned from; of repeated ones the
    lower label counts.  Null and empty texts have no readings and get the
    score of a text without any.  Without labels the starting weights hold.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = staged(sample_of(labels, label, most_labelled, key).withColumnRenamed(key, "key"), "toxicity-sample")
    known = staged(texts.join(sample, "key").select("text", F.col("label").cast("int").alias("label")), "toxicity-texts")
    stems = learned_stems(known)
    names = [f"r{i}" for i in range(len(READINGS))]
    columns = ", ".join(f"{n} double" for n in names)

    def read(frame: pd.DataFrame) -> np.ndarray:
        classes, grammar = WordClasses(stems), clause_grammar()
        return np.array([readings(t, classes, grammar) for t in frame["text"].fillna("")]).reshape(-1, len(READINGS))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(read(batch), columns=names).assign(label=batch["label"].to_numpy())

    rows = known.mapInPandas(count, columns + ", label int").toPandas()
    weights = fit_weights(rows[names].to_numpy(), rows["label"].to_numpy(float)) if len(rows) else STARTING_WEIGHTS

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = read(batch)
            logit = np.log1p(counts) @ weights[:-1] + weights[-1]
            yield pd.DataFrame({"key": batch["key"], "score": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}
                               | dict(zip(names, counts.T)))

    return (texts.mapInPandas(judge, f"key {kind}, score double, {columns}")
            .withColumnsRenamed({"key": key, **{n: ("insult" if r[0] == "i" else "threat") + r[1:].replace("-", "_")
                                                for n, r in zip(names, READINGS)}}))
