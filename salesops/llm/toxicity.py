"""Toxicity of whole texts from matched clauses.

Small finite-state machines read each clause word by word: one finds insults,
one the person aimed at, one negation before an insult, one reported speech and
one threats (an announcement, violence, a target).  Run together as one
composed machine, they tell an insult thrown at someone from one that is
denied or quoted.  A clause's weight is the sum of its insults' weights, and
labelled documents teach which words are insults, in any language, and how much
each kind of clause counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesops.llm.labelled import labelled_sample, sketch, without_copies

INSULT, VIOLENCE, TARGET, NEGATION, REPORT, ANNOUNCE, OTHER = range(7)
INSULTS = (
    "idiot moron stupid imbecile loser scum trash worthless pathetic disgusting clown dumb bastard bitch asshole "
    "cretin filth vermin degenerate"
).split()
_WORDS = {
    VIOLENCE: "kill hurt beat stab shoot destroy strangle burn smash murder".split(),
    TARGET: "you your yourself u he him she her they them vous tu te toi du dich euch ihr usted tú te vosotros".split(),
    NEGATION: "not no never isn't aren't wasn't don't nobody nicht kein keine nie pas jamais nunca".split(),
    REPORT: "said says wrote quoted called claimed reported alleged sagte schrieb nannte dit écrit appelé dijo escribió llamó".split(),
    ANNOUNCE: "will i'll gonna going shall must should werde vais voy".split(),
}
#: Each machine: (state, word class) to next state.  Without an entry a machine returns to the state under None, or stays.
MACHINES = (
    {(0, INSULT): 1},
    {(0, TARGET): 1},
    {(0, NEGATION): 1, (1, INSULT): 4, (2, INSULT): 4, (3, INSULT): 4, (1, None): 2, (2, None): 3, (3, None): 0},
    {(0, REPORT): 1},
    {(0, ANNOUNCE): 1, (1, VIOLENCE): 2, (2, TARGET): 3},
)
KINDS = ("direct", "targeted", "negated", "reported", "threat")
#: What the kinds of clause weigh before any labels are seen; the last is the constant.
PRIOR = np.array([1.0, 1.5, 0.3, 0.3, 1.5, -2.0])
_STRIP = ".,;:!?\"'()[]{}<>*#$%&|…«»“”„¿¡-_"
_CLAUSE = re.compile(r"[.;:!?\n]+")


def compose(machines: tuple[dict, ...]) -> dict[tuple[tuple, int], tuple]:
    """The machines run side by side: every reachable tuple of states, and where each word class leads."""
    table, todo = {}, [(0,) * len(machines)]
    while todo:
        states = todo.pop()
        for kind in range(OTHER + 1):
            if (states, kind) not in table:
                after = tuple(m.get((s, kind), m.get((s, None), s)) for m, s in zip(machines, states))
                table[states, kind] = after
                todo.append(after)
    return table


def clause_kind(states: tuple) -> str | None:
    """What a clause is, from the states that the machines end in."""
    insult, target, negation, report, threat = states
    if threat == 3:
        return "reported" if report else "threat"
    if not insult:
        return None
    return "reported" if report else "negated" if negation == 4 else "targeted" if target else "direct"


class Grammar:
    """Scores texts with insult weights for words and for word beginnings."""

    def __init__(self, weights: dict[str, float]):
        self._weights = {**dict.fromkeys(INSULTS, 3.0), **weights}
        self._classes = {w: (kind, 0.0) for kind, words in _WORDS.items() for w in words}
        self._moves = compose(MACHINES)
        self._cache: dict[str, tuple[int, float]] = {}

    def word(self, token: str) -> tuple[int, float]:
        """A token's class and insult weight."""
        found = self._cache.get(token)
        if found is None:
            word = token.lower().strip(_STRIP)
            found = self._classes.get(word)
            if found is None:
                weight = max(self._weights.get(part, 0.0) for part in parts(word))
                found = (INSULT, weight) if weight > 0 else (OTHER, 0.0)
            if len(self._cache) > 500_000:
                self._cache.clear()
            self._cache[token] = found
        return found

    def features(self, text: str) -> list[float]:
        """The weight of the clauses of each kind in ``text``."""
        totals = dict.fromkeys(KINDS, 0.0)
        if any(self.word(t)[0] <= VIOLENCE for t in set(text.split())):
            for clause in _CLAUSE.split(text):
                states, weight = (0,) * len(MACHINES), 0.0
                for token in clause.split():
                    kind, value = self.word(token)
                    states = self._moves[states, kind]
                    weight += value
                if kind := clause_kind(states):
                    totals[kind] += max(weight, 3.0 if kind == "threat" else 0.0)
        return [np.log1p(v) for v in totals.values()]


def parts(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which stand for it in languages that build long words."""
    return (word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) >= n))


def learn_insults(examples: Iterable[tuple[int, list[str]]], least: float = 1.5) -> dict[str, float]:
    """Weights of words and beginnings that toxic documents use far more often, from (label, distinct words).

    A weight is the lower end of the 90 % interval of the log ratio between
    the two kinds of documents.
    """
    counts, totals = (Counter(), Counter()), [1, 1]
    for label, words in examples:
        totals[label] += 1
        counts[label].update({p for w in words for p in parts(w)})
    weights = {}
    for part, toxic in counts[1].items():
        clean = counts[0][part]
        ratio = np.log((toxic + 0.5) / totals[1]) - np.log((clean + 0.5) / totals[0])
        weight = ratio - 1.64 * (1 / (toxic + 0.5) + 1 / (clean + 0.5)) ** 0.5
        if weight >= least:
            weights[part] = min(float(weight), 5.0)
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression weights (the constant last) by Newton's method, drawn towards ``prior``."""
    x, w = np.column_stack([x, np.ones(len(x))]), prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 8_000) -> DataFrame:
    """``docs`` (doc_id, text and any more) with toxicity: the probability, from 0 to 1, that a text is toxic.

    Learns from at most ``rows`` labelled documents, none of them held out.
    Only the text counts.  Null and empty texts get the score of a text without
    any matched clause.  Without labelled rows the built-in weights hold.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, label, rows)

    def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [[t.lower().strip(_STRIP) for t in (x or "").split()] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"label": batch.column("_label"), "sketch": [sketch(w) for w in split], "words": [sorted(set(w) - {""}) for w in split]},
                pa.schema([("label", pa.int32()), ("sketch", pa.list_(pa.int64())), ("words", pa.list_(pa.string()))]),
            )

    seen = sample.mapInArrow(read_words, "label int, sketch array<long>, words array<string>").toArrow()
    own = without_copies(seen["sketch"].to_pylist())
    grammar = Grammar(learn_insults((seen["label"][i].as_py(), seen["words"][i].as_py()) for i in own.tolist()))

    def read_clauses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grammar.features(x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch.column("_label"), "features": pa.array(found, pa.list_(pa.float64()))})

    known = sample.mapInArrow(read_clauses, "label int, features array<double>").toArrow()
    x = np.array(known["features"].to_pylist(), float).reshape(-1, len(KINDS))
    weights = fit_logistic(x, known["label"].to_numpy(), PRIOR)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([grammar.features(x or "") for x in batch.column("text").to_pylist()]).reshape(-1, len(KINDS))
            scores = 1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``threshold``."""
    return score_toxicity(docs, labels).where(F.col("toxicity") < threshold).select(*[c for c in docs.columns if c != "toxicity"])
