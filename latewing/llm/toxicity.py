"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into signs: insult, threat, target, negation, reported
speech, or other. Transducers for negation, reported speech and targets are composed into one
machine that reads these signs once and says how each insult or threat is meant. A document's
score weighs how many clauses of each meaning it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm.labelled import fit_logistic, labelled_sample

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "oITynr"

# Function words of English, German, French and Spanish that change how an insult is meant.
TARGETS = "you your you're u he she they him her them du dich dir ihr euch er sie tu toi te vous il elle ils tú ti usted ustedes él ella ellos".split()
NEGATIONS = "not no never isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca ningún".split()
REPORTS = "said says wrote called quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
THREATS = "kill hurt destroy töten umbringen verletzen tuer frapper matar golpear".split()

# Insults known before any label is read; further ones are learned.
INSULTS = "idiot moron stupid dumb fool loser scum trash worthless pathetic disgusting clown jerk imbecil imbécil estúpid dumm blöd".split()

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
STEM_LENGTHS = (4, 5, 6, 8)
MEANINGS = ("insult", "aimed", "denied", "reported", "threat")


@dataclass
class Transducer:
    """A deterministic machine: (state, sign) -> (next state, sign put out). Pairs not listed keep both."""

    arcs: dict[tuple[object, str], tuple[object, str]]
    start: object = 0

    def step(self, state: object, sign: str) -> tuple[object, str]:
        """One move."""
        return self.arcs.get((state, sign), (state, sign))

    def then(self, other: Transducer, signs: str) -> Transducer:
        """One machine that feeds this one's output to ``other``, for inputs from ``signs``."""
        start = (self.start, other.start)
        arcs, todo = {}, [start]
        seen = {start}
        while todo:
            here = todo.pop()
            for sign in signs:
                mine, middle = self.step(here[0], sign)
                theirs, out = other.step(here[1], middle)
                arcs[here, sign] = ((mine, theirs), out)
                if (mine, theirs) not in seen:
                    seen.add((mine, theirs))
                    todo.append((mine, theirs))
        return Transducer(arcs, start)


def clause_grammar(reach: int = 2) -> Transducer:
    """The composed grammar. It puts out D for a denied insult or threat, R for a reported one, A for one
    after a target, and I or T for others; a negation reaches ``reach`` words beyond it."""
    negation = Transducer({(k, s): (k - 1, "D" if s in (INSULT, THREAT) else s)
                           for k in range(1, reach + 1) for s in (OTHER, INSULT, THREAT, TARGET, REPORT)}
                          | {(k, NEGATION): (reach, NEGATION) for k in range(reach + 1)})
    report = Transducer({(0, REPORT): (1, REPORT), (1, INSULT): (1, "R"), (1, THREAT): (1, "R")})
    target = Transducer({(0, TARGET): (1, TARGET), (1, INSULT): (1, "A"), (1, THREAT): (1, "A")})
    signs = OTHER + INSULT + THREAT + TARGET + NEGATION + REPORT
    return negation.then(report, signs).then(target, signs)


@dataclass
class ToxicityModel:
    """Word stems that insult, and the weight of each clause meaning."""

    stems: list[str]
    weights: np.ndarray
    grammar: Transducer = field(default_factory=clause_grammar)

    def __post_init__(self) -> None:
        self.signs = {w: sign for words, sign in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT),
                                                  (THREATS, THREAT)) for w in words}
        known = [rf"{re.escape(s)}" for s in sorted(self.stems, key=len, reverse=True)]
        self.finder = re.compile(rf"(?<![^\W\d_])(?:{'|'.join([*known, *(t + r'(?![^\W\d_])' for t in THREATS)])})")
        self.starts = {n: {s for s in self.stems if len(s) == n} for n in {len(s) for s in self.stems}}

    def sign(self, word: str) -> str:
        """The lexicon's sign for a lower-case word."""
        if any(word[:n] in stems for n, stems in self.starts.items()):
            return INSULT
        return self.signs.get(word, OTHER)

    def meanings(self, text: str) -> np.ndarray:
        """How many clauses of ``text`` hold an insult or threat of each of MEANINGS."""
        text = text.lower()
        counts, done = Counter(), -1
        for hit in self.finder.finditer(text):
            if hit.start() < done:
                continue
            begin = max(text.rfind(mark, max(done, 0), hit.start()) for mark in ".!?;:\n") + 1
            end = CLAUSE_END.search(text, hit.end())
            done = end.start() if end else len(text)
            state, found = self.grammar.start, set()
            for word in WORD.findall(text, begin, done):
                state, out = self.grammar.step(state, self.sign(word))
                found.add(out)
            counts.update(found)
        return np.array([counts["I"], counts["A"], counts["D"], counts["R"], counts["T"]], dtype=float)

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic."""
        z = float(_inputs(self.meanings(text)) @ self.weights)
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def _inputs(meanings: np.ndarray) -> np.ndarray:
    return np.append(np.log1p(meanings), 1.0)


def text_stems(text: str) -> set[str]:
    """The starts of STEM_LENGTHS letters, and the whole, of every word of ``text`` with four letters or more."""
    words = {w for w in re.findall(r"[^\W\d_]+", text.lower()) if len(w) >= min(STEM_LENGTHS)}
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n} | {w for w in words if len(w) <= 12}


def learn_stems(sample: DataFrame, min_docs: int = 3, purity: float = 0.97) -> list[str]:
    """Known insults, and stems that explain the other toxic rows of ``sample`` (``id``, ``text``, ``label``).

    Stems that stand almost only in toxic texts are candidates. They are taken greedily, each
    time the one that covers the most toxic texts not yet covered, so that chance words of a
    much-copied toxic text are not taken. All counts are made on the cluster; the sample's
    bound also bounds what returns to the caller.
    """
    stems = F.pandas_udf(_stem_lists, "array<string>")
    rows = sample.select("id", "label", F.explode(stems("text")).alias("stem"))
    pure = (rows.groupBy("stem").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("n"))
            .where((F.col("bad") >= min_docs) & (F.col("bad") >= purity * F.col("n"))))
    held = (rows.where("label = 1").join(pure.where("bad = n or bad >= 20"), "stem")
            .groupBy("stem").agg(F.collect_set("id").alias("ids"))).toPandas()
    covers = {s: set(ids) for s, ids in zip(held["stem"], held["ids"])}
    chosen = list(INSULTS)
    known = set().union(*(covers.pop(s, set()) for s in INSULTS))
    covers = {s: left for s, ids in covers.items() if (left := ids - known)}
    while covers:
        best = max(covers, key=lambda s: (len(covers[s]), -len(s), s))
        if len(covers[best]) < min_docs:
            break
        taken = covers.pop(best)
        chosen.append(best)
        covers = {s: left for s, ids in covers.items() if len(left := ids - taken) >= min_docs}
    return chosen


def _stem_lists(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(text_stems(t or "")) for t in texts])


_stem_lists.__annotations__ = {"texts": pd.Series, "return": pd.Series}


def train_toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic",
                         max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn stems and clause weights from at most about ``max_rows`` labelled documents.

    Without toxic rows nothing is learned beyond the known words, and the weights stay at their priors:
    plain and aimed insults and threats count for toxicity, denied and reported ones less.
    """
    prior = np.array([4.0, 5.0, 1.0, 1.0, 1.0, -3.0])
    sample = labelled_sample(docs, labels, label, usable, max_rows, id_col, text_col)
    model = ToxicityModel(learn_stems(sample), prior)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"], "m": [model.meanings(t).tolist() for t in rows["text"]]})

    got = sample.mapInPandas(count, "label int, m array<double>").toPandas()
    if len(got):
        x = np.array([_inputs(np.array(m)) for m in got["m"]])
        model.weights = fit_logistic(x, got["label"].to_numpy(dtype=float), prior)
    return model


def toxicity_scores(text: Column, model: ToxicityModel) -> Column:
    """The model's score of each text, from 0 to 1; null texts score as empty ones."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or "") for t in texts], dtype=float)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "double")(text)
