"""Logistic models for several penalties and several splits of one table, fitted in shared passes.

A search over folds or months fits many models to nearly the same rows. Here the
rows are stored once as packed blocks of numbers, and each pass over them sums up
loss and gradient of every model that has not converged. The curvature of a split's
loss is at most that at zero coefficients, which is summed up once; it scales all
steps, so a few passes are enough for any penalty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.operators.features import FlightEncoderModel, join_levels
from latewing.session import store_rows

MAX_PASSES = 500
# A model has converged once a step can lower its loss by no more than this share of its total weight.
TOLERANCE = 1e-11
# A model that is kept goes on until a step can lower its loss by no more than this, whatever its weight.
KEPT_TOLERANCE = 1e-13
MEMORY = 10
_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Split:
    """A fitted encoder, the weight of each class, the parts of the table learned from and the part scored."""

    encoder: FlightEncoderModel
    weights: dict[int, float]
    fit: list[int]
    held: int


@dataclass
class _Design:
    """How the stored columns become the feature matrix of one split: an intercept, scaled numbers, one-hot levels."""

    numbers: list[int]
    fill: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    slots: list[np.ndarray]
    width: int
    weights: dict[int, float]
    parts: dict[str, list[int]]

    def block(self, values: np.ndarray, levels: np.ndarray) -> _Block:
        numbers = np.ones((len(self.numbers) + 1, values.shape[1]))
        for i, n in enumerate(self.numbers):
            v = values[n]
            numbers[i + 1] = (np.where(np.isnan(v), self.fill[i], v) - self.center[i]) / self.scale[i]
        places = [slots[level] for slots, level in zip(self.slots, levels)]
        return _Block(numbers, [np.where(at >= 0, at, self.width) for at in places], self.width)


@dataclass
class _Block:
    """Rows of a feature matrix: leading columns with values, and the places of ones (the width itself: none)."""

    numbers: np.ndarray
    places: list[np.ndarray]
    width: int

    def times(self, w: np.ndarray) -> np.ndarray:
        """The matrix times ``w``."""
        z = self.numbers.T @ w[:len(self.numbers)]
        w = np.vstack([w, np.zeros((1, w.shape[1]))])
        for at in self.places:
            z += w[at]
        return z

    def sums(self, r: np.ndarray) -> np.ndarray:
        """The transposed matrix times ``r``."""
        out = np.zeros((self.width, r.shape[1]))
        for column, values in enumerate(np.ascontiguousarray(r.T)):
            for at in self.places:
                out[:, column] += np.bincount(at, values, self.width + 1)[:self.width]
        out[:len(self.numbers)] += self.numbers @ r
        return out

    def dense(self) -> np.ndarray:
        x = np.zeros((self.numbers.shape[1], self.width + 1))
        x[:, :len(self.numbers)] = self.numbers.T
        for at in self.places:
            x[np.arange(len(x)), at] = 1.0
        return x[:, :-1]


@dataclass
class _Fit:
    """One model on its way to the minimum."""

    ridge: np.ndarray
    inverse: np.ndarray
    trial: np.ndarray
    at: np.ndarray | None = None
    loss: float = np.inf
    slope: np.ndarray | None = None
    steps: list[tuple] = field(default_factory=list)
    done: bool = False

    def move(self, loss: float, slope: np.ndarray, tolerance: float) -> None:
        """Take the sums at ``trial`` and choose the next one, or stop."""
        loss, slope = loss + 0.5 * self.ridge @ self.trial ** 2, slope + self.ridge * self.trial
        if self.at is not None and loss > self.loss + 1e-13 * abs(self.loss):
            # Without remembered steps the curvature bound makes every step go down, but for rounding.
            self.done = not self.steps
            self.steps, self.trial = [], self.at - self.inverse @ self.slope
            if self.done:
                self.trial = self.at
            return
        if self.at is not None:
            s, y = self.trial - self.at, slope - self.slope
            if s @ y > 0:
                self.steps = [*self.steps[1 - MEMORY:], (s, y, 1.0 / (s @ y))]
        self.at, self.loss, self.slope = self.trial, loss, slope
        self.done = slope @ self.inverse @ slope <= tolerance
        if not self.done:
            self.trial = self.at - self._scaled(slope)

    def _scaled(self, q: np.ndarray) -> np.ndarray:
        """The slope times the inverse curvature, as corrected by the latest steps (L-BFGS)."""
        shares = []
        for s, y, r in reversed(self.steps):
            shares.append(r * (s @ q))
            q = q - shares[-1] * y
        q = self.inverse @ q
        for (s, y, r), a in zip(self.steps, reversed(shares)):
            q = q + s * (a - r * (y @ q))
        return q


def _designs(splits: list[Split], numeric: list[str], levels: dict[str, dict]) -> dict[int, _Design]:
    out = {}
    for k, split in enumerate(splits):
        stats, enc = split.encoder.fitted(), split.encoder
        kept = enc.getOrDefault(enc.numericCols)
        start = 1 + len(kept)
        slots = []
        for column, places in levels.items():
            own = {v["level"]: v["slot"] for v in stats["vocabulary"] if v["column_name"] == column}
            # The last place is that of levels that no split knows.
            slots.append(np.array([own[v] + start if v in own else -1 for v in places] + [-1]))
            start += max(own.values(), default=-1) + 1
        scales = [stats["scales"][c] for c in kept]
        out[k] = _Design([numeric.index(c) for c in kept],
                         np.array([stats["medians"][c]["median"] or 0.0 for c in kept]),
                         np.array([s["median"] or 0.0 for s in scales]), np.array([float(s["scale"]) for s in scales]),
                         slots, start, split.weights, {"fit": split.fit, "held": [split.held]})
    return out


def _stored(df: DataFrame, part: str, label: str, numeric: list[str], levels: dict[str, dict]) -> DataFrame:
    """The rows in blocks of one part each, written once: labels, then numbers and level places column by column.

    A pass reads a block as a few long values, which costs a fraction of handing over each row's values.
    """
    for i, (column, places) in enumerate(levels.items()):
        df = join_levels(df, column, list(places.items()), f"_level_{i}")
    rows = df.select(F.col(part).cast("int").alias("part"), F.col(label).cast("int").alias("label"),
                     *[F.col(c).cast("double").alias(f"n{i}") for i, c in enumerate(numeric)],
                     *[F.coalesce(f"_level_{i}", F.lit(len(places))).alias(f"l{i}") for i, places in enumerate(levels.values())])
    n = len(numeric)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, labels, *rest = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            blocks = [(int(p), chosen[start:start + _BLOCK_ROWS]) for p in np.unique(parts)
                      for chosen in [np.flatnonzero(parts == p)] for start in range(0, len(chosen), _BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in blocks], pa.int32()),
                 pa.array([labels[b].astype(np.int32).tobytes() for _, b in blocks], pa.binary()),
                 pa.array([b"".join(c[b].astype(float).tobytes() for c in rest[:n]) for _, b in blocks], pa.binary()),
                 pa.array([b"".join(c[b].astype(np.int32).tobytes() for c in rest[n:]) for _, b in blocks], pa.binary())],
                ["part", "labels", "numbers", "levels"])

    return store_rows(rows.mapInArrow(pack, "part int, labels binary, numbers binary, levels binary"), "split_rows")


def _summed(rows: DataFrame, designs: dict[int, _Design], side: str,
            measure: Callable[[int, _Block, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """``measure(split, features, labels)`` summed over each split's rows; one record per split leaves a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                label = np.frombuffer(packed[0], np.int32)
                values = np.frombuffer(packed[1]).reshape(-1, len(label))
                levels = np.frombuffer(packed[2], np.int32).reshape(-1, len(label))
                for k, design in designs.items():
                    if part in design.parts[side]:
                        found = measure(k, design.block(values, levels), label)
                        sums[k] = sums[k] + found if k in sums else found
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([s.astype(float).tobytes() for s in sums.values()], pa.binary())],
                                         ["split", "sums"])

    total: dict[int, np.ndarray] = {}
    for k, found in rows.mapInArrow(run, "split int, sums binary").collect():
        total[k] = total.get(k, 0.0) + np.frombuffer(found)
    return total


def _class_weights(design: _Design, label: np.ndarray) -> np.ndarray:
    return np.where(label == 1, design.weights[1], design.weights[0])


def _fitted(rows: DataFrame, designs: dict[int, _Design], penalties: list[float], tolerances: dict[int, float]) -> dict[int, np.ndarray]:
    """Coefficients by split: one column per penalty C, the intercept first."""
    def curvature(k: int, x: _Block, label: np.ndarray) -> np.ndarray:
        half = x.dense() * (0.5 * np.sqrt(_class_weights(designs[k], label)))[:, None]
        return (half.T @ half).ravel()

    fits: dict[int, list[_Fit]] = {}
    for k, sums in _summed(rows, designs, "fit", curvature).items():
        width = designs[k].width
        for c in penalties:
            ridge = np.full(width, 1.0 / c)
            ridge[0] = 0.0
            fits.setdefault(k, []).append(_Fit(ridge, np.linalg.inv(sums.reshape(width, width) + np.diag(ridge)), np.zeros(width)))
    for _ in range(MAX_PASSES):
        moving = {k: [f for f in models if not f.done] for k, models in fits.items()}
        moving = {k: models for k, models in moving.items() if models}
        if not moving:
            break
        trials = {k: np.stack([f.trial for f in models], axis=1) for k, models in moving.items()}

        def slopes(k: int, x: _Block, label: np.ndarray) -> np.ndarray:
            z, y, v = x.times(trials[k]), label[:, None], _class_weights(designs[k], label)[:, None]
            e = np.exp(-np.abs(z))
            loss = v * (np.maximum(z, 0.0) - y * z + np.log1p(e))
            return np.vstack([loss.sum(axis=0), x.sums(v * (np.where(z >= 0, 1.0, e) / (1.0 + e) - y))]).ravel()

        for k, sums in _summed(rows, {k: designs[k] for k in moving}, "fit", slopes).items():
            for model, column in zip(moving[k], sums.reshape(-1, len(moving[k])).T):
                model.move(column[0], column[1:], tolerances[k])
    return {k: np.stack([f.trial if f.at is None else f.at for f in models], axis=1) for k, models in fits.items()}


def coefficients(df: DataFrame, label: str, encoder: FlightEncoderModel, weights: dict[int, float], penalty: float) -> np.ndarray:
    """The intercept and the coefficient of each slot that fit all rows best, for rows of both classes."""
    split = Split(encoder, weights, [0], 0)
    numeric, levels = encoder.getOrDefault(encoder.numericCols), _known_levels([split])
    rows = _stored(df.withColumn("_part", F.lit(0)), "_part", label, numeric, levels)
    return _fitted(rows, _designs([split], numeric, levels), [penalty], {0: KEPT_TOLERANCE})[0][:, 0]


def _known_levels(splits: list[Split]) -> dict[str, dict]:
    """By categorical input, a number for each level that any split knows."""
    known: dict[str, dict] = {c: {} for c in splits[0].encoder.getOrDefault(splits[0].encoder.categoricalCols)}
    for split in splits:
        for v in split.encoder.fitted()["vocabulary"]:
            known[v["column_name"]].setdefault(v["level"], len(known[v["column_name"]]))
    return known


def split_confusions(df: DataFrame, part: str, label: str, splits: list[Split], penalties: list[float],
                     n_fit: list[int]) -> list[np.ndarray]:
    """Per split, the counts (late and called late, on time but called late, late but missed, rest) by penalty.

    ``part`` holds the numbers that the splits refer to; ``n_fit`` are the row counts they learn from.
    Rows are called late where the probability exceeds a half. A split that learns from one class only always says that class.
    """
    numeric = sorted({c for s in splits for c in s.encoder.getOrDefault(s.encoder.numericCols)})
    known = _known_levels(splits)
    designs = _designs(splits, numeric, known)
    rows = _stored(df, part, label, numeric, known)
    both = {k: d for k, d in designs.items() if len(d.weights) == 2}
    fitted = _fitted(rows, both, penalties, {k: TOLERANCE * n_fit[k] for k in both}) if both else {}
    for k, d in designs.items():
        if k not in fitted:
            fitted[k] = np.zeros((d.width, len(penalties)))
            fitted[k][0] = 1.0 if 1 in d.weights else -1.0

    def confusion(k: int, x: _Block, y: np.ndarray) -> np.ndarray:
        called, late = x.times(fitted[k]) > 0, (y == 1)[:, None]
        return np.stack([(called & late).sum(axis=0), (called & ~late).sum(axis=0), (~called & late).sum(axis=0),
                         (~called & ~late).sum(axis=0)]).ravel()

    counts = _summed(rows, designs, "held", confusion)
    return [counts.get(k, np.zeros(4 * len(penalties))).reshape(4, -1).T.astype(int) for k in range(len(splits))]
