"""A text quality classifier: n-gram indicators scaled by naive Bayes ratios under a linear hinge-loss model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm.labelled import fit_logistic, labelled_sample
from latewing.llm.storage import stored

SLOTS = 1 << 20
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


def _outline(word: str) -> bytes:
    """The word's form: runs of letters and digits as one sign each, the rest as it stands."""
    letters = "A" if len(word) > 1 and word.isupper() else "a"
    return DIGITS.sub("9", LETTERS.sub(letters, word)).encode("utf-8", "surrogatepass")


def ngram_slots(text: str, outlines: dict[str, bytes] | None = None) -> np.ndarray:
    """The sorted hash slots of the n-grams that stand in ``text``.

    These are words and pairs of words, and runs of one to three word outlines, in which a
    word that repeats the one before it is marked as such. ``outlines`` keeps outlines
    between calls.
    """
    outlines = {} if outlines is None else outlines
    if len(outlines) > 300_000:
        outlines.clear()
    words = text.split()
    forms = []
    before = None
    for w in words:
        if w == before:
            forms.append(b"=")
            continue
        form = outlines.get(w)
        if form is None:
            form = outlines[w] = _outline(w)
        forms.append(form)
        before = w
    raw = [w.encode("utf-8", "surrogatepass") for w in words]
    grams = {b"", *raw, *map(b" ".join, zip(raw, raw[1:])), 
             *(b"\n" + f for f in set(forms)), *map(b"\n".join, zip(forms, forms[1:])),
             *map(b"\n".join, zip(forms, forms[1:], forms[2:]))}
    return np.unique(np.fromiter(map(crc32, grams), dtype=np.int64, count=len(grams)) & (SLOTS - 1))


@dataclass
class QualityModel:
    """Two rows over the n-gram slots, and the line that turns a margin into log-odds.

    The first row sums to a text's margin, the second to its squared norm.
    """

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, slots: np.ndarray) -> float:
        """Signed distance from the boundary, for the text's indicators scaled to length 1."""
        total, square = self.weights[:, slots].sum(axis=1)
        return float(total / np.sqrt(square)) if square > 0 else 0.0

    def score(self, slots: np.ndarray) -> float:
        """Probability that a text with these slots is of good quality."""
        z = self.slope * self.margin(slots) + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, c: float = 1.0,
              max_passes: int = 40, tolerance: float = 0.01, seed: int = 5) -> np.ndarray:
    """Slot weights that minimise half their squared norm plus ``c`` times the hinge losses.

    Dual coordinate descent: one bound-constrained step for each row in turn, in a new random
    order each pass, until no projected gradient in a pass exceeds ``tolerance``. Row i has the
    value ``scale[slot]`` divided by the row's norm in each of its slots.
    """
    norms = [float(np.sqrt((scale[r] ** 2).sum())) for r in rows]
    w, duals, rng = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(max_passes):
        worst = 0.0
        for i in rng.permutation(len(rows)):
            if not norms[i]:
                continue
            slots = rows[i]
            v = scale[slots] / norms[i]
            slope = signs[i] * float(w[slots] @ v) - 1
            pull = min(slope, 0.0) if duals[i] == 0 else max(slope, 0.0) if duals[i] == c else slope
            worst = max(worst, abs(pull))
            if pull:
                new = min(max(duals[i] - slope, 0.0), c)
                w[slots] += (new - duals[i]) * signs[i] * v
                duals[i] = new
        if worst < tolerance:
            break
    return w


def class_ratio(good: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Log ratio of each slot's smoothed share among good texts to that among bad ones; 0 where none was seen."""
    up, down = good + 1.0, seen - good + 1.0
    return np.where(seen > 0, np.log(up / up.sum()) - np.log(down / down.sum()), 0.0)


def fit_model(rows: list[np.ndarray], good: np.ndarray, held: np.ndarray, ratio: np.ndarray) -> QualityModel:
    """Fit on rows of slots and their 0/1 labels; ``held`` rows only calibrate the scores.

    With rows of one class or none, every text gets the smoothed share of good rows.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    if not all(len(set(part)) == 2 for part in (good[held], good[~held])):
        return QualityModel(np.zeros((2, SLOTS), dtype=np.float32), 0.0, float(np.log(share / (1 - share))))
    w = fit_hinge([r for r, h in zip(rows, held) if not h], 2.0 * good[~held] - 1, ratio) * ratio
    model = QualityModel(np.stack([w, ratio ** 2]).astype(np.float32), 1.0, 0.0)
    margins = np.array([model.margin(r) for r, h in zip(rows, held) if h])
    model.slope, model.offset = fit_logistic(np.column_stack([margins, np.ones(len(margins))]), good[held],
                                             np.array([2.0, 0.0]), 0.1)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "quality",
                        max_rows: int = 20_000, min_texts: int = 3, id_col: str = "doc_id",
                        text_col: str = "text") -> QualityModel:
    """Fit on at most about ``max_rows`` labelled documents.

    N-grams are found and counted on the cluster. Those in fewer than ``min_texts`` texts are
    left out, so what the fit gathers is small: SLOTS bounds the counts, ``max_rows`` the rows.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        outlines: dict[str, bytes] = {}
        for rows in batches:
            yield pd.DataFrame({"id": rows["id"].astype(str), "label": rows["label"],
                                "slots": [ngram_slots(t, outlines) for t in rows["text"]]})

    sample = labelled_sample(docs, labels, label, usable, max_rows, id_col, text_col)
    found = stored(sample.mapInPandas(find, "id string, label int, slots array<int>")
                   .withColumn("held", F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(5)) == 0), "ngrams")
    counts = (found.where("not held").select("label", F.explode("slots").alias("slot"))
              .groupBy("slot").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("seen"))
              .where(F.col("seen") >= min_texts).toArrow())
    good, seen = np.zeros(SLOTS), np.zeros(SLOTS)
    at = counts["slot"].to_numpy()
    good[at], seen[at] = counts["good"].to_numpy(), counts["seen"].to_numpy()
    usual = seen > 0

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(slots=[s[usual[s]].astype("<i4").tobytes() for s in rows["slots"]])

    got = found.mapInPandas(prune, "id string, label int, slots binary, held boolean").toArrow().sort_by("id")
    return fit_model([np.frombuffer(s.as_py(), "<i4") for s in got["slots"]], got["label"].to_numpy().astype(int),
                     got["held"].to_numpy().astype(bool), class_ratio(good, seen))


def quality_scores(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The model's score of each text, from 0 to 1; null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)  # SLOTS bounds its size

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        outlines: dict[str, bytes] = {}
        for texts in batches:
            yield pd.Series([shared.value.score(ngram_slots(t or "", outlines)) for t in texts], dtype=float)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "double")(text)
