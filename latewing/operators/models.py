"""Training, tuning, scoring and explaining the delay classifiers with Spark ML.

Each model is a ``PipelineModel`` of the fitted ``FlightEncoder`` and a
class-weighted MLlib classifier. Fits run as distributed aggregations over a
checkpointed training table; only fitted models and metrics reach the driver.
Settings of a random search run concurrently from a small thread pool, as
``CrossValidator(parallelism=...)`` does; logistic ones share their passes.
"""

from __future__ import annotations

import itertools
import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassifier,
)
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.operators import evaluate as ev
from latewing.operators.features import (
    FlightEncoder, class_weights, prune_correlated, with_class_weights,
)
from latewing.operators.logistic_splits import Split, coefficients, split_confusions
from latewing.operators.nested_forests import nested_f1, shared_growths

LABEL = "is_delayed"
WEIGHT = "weight"
ROW_KEY = ["source_file", "line_no"]

# Untuned settings of each model.
LOGISTIC_DEFAULT = {"C": 1.0}
FOREST_DEFAULT = {"n_estimators": 200, "max_depth": 24, "min_samples_leaf": 10, "max_features": "sqrt"}
BOOSTING_DEFAULT = {"learning_rate": 0.08, "max_depth": 7, "max_leaf_nodes": 48, "l2_regularization": 0.1,
                    "min_samples_leaf": 20}
BOOSTING_MAX_ROUNDS = 300
BOOSTING_HOLDOUT = 0.12
BOOSTING_PATIENCE = 20
# Round budgets tried in turn; boosting is deterministic, so a shorter fit is a prefix of a longer one.
BOOSTING_STEPS = (50, 100, 200, 300)
LOGISTIC_MAX_ITER = 3000

# Random-search spaces.
LOGISTIC_C_RANGE = (1e-4, 1e2)
FOREST_SPACE = {"n_estimators": [100, 200, 300], "max_depth": [10, 15, 20, 24],
                "min_samples_leaf": [5, 10, 20], "max_features": ["sqrt", "log2"]}
BOOSTING_SPACE = {"learning_rate": [0.05, 0.08, 0.1, 0.15, 0.2], "max_depth": [5, 7, 9],
                  "max_leaf_nodes": [31, 48, 63], "l2_regularization": [0.0, 0.1, 0.5],
                  "min_samples_leaf": [10, 20, 30]}
SEARCH_TOL = 1e-6
SEARCH_SIZES = {"logistic": 15, "random_forest": 12, "boosted_trees": 12}


def boosting_depth(params: dict) -> int:
    """The greatest depth that keeps the leaf cap: a tree of depth d has at most 2 ** d leaves."""
    return min(int(params["max_depth"]), int(params["max_leaf_nodes"]).bit_length() - 1)


def classifier(model: str, params: dict, n_rows: int, seed: int = 42, tol: float = 1e-9):
    """The MLlib classifier for a model name and its settings.

    Logistic: the objective 1/2 |w|^2 + C sum v_i loss_i equals MLlib's
    weighted mean loss plus regParam/2 |w|^2 with regParam = 1 / (C W), W the
    total weight, here the row count because balanced weights sum to it.
    Trees: MLlib has no leaf-count cap for boosting, so the depth is lowered until
    the cap holds, and no L2 term; leaf rows and the step size carry over.
    """
    if model == "logistic":
        return LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                                  regParam=1.0 / (float(params["C"]) * n_rows), elasticNetParam=0.0,
                                  standardization=False, maxIter=LOGISTIC_MAX_ITER, tol=tol,
                                  aggregationDepth=2)
    if model == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                                      numTrees=int(params["n_estimators"]), maxDepth=int(params["max_depth"]),
                                      minInstancesPerNode=int(params["min_samples_leaf"]),
                                      featureSubsetStrategy=params["max_features"], seed=seed,
                                      maxMemoryInMB=1024, cacheNodeIds=True)
    if model == "boosted_trees":
        kw = dict(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                  maxIter=BOOSTING_MAX_ROUNDS, stepSize=float(params["learning_rate"]),
                  maxDepth=boosting_depth(params),
                  minInstancesPerNode=int(params["min_samples_leaf"]), maxBins=255, seed=seed, cacheNodeIds=True)
        if "max_rounds" in params:
            kw["maxIter"] = int(params["max_rounds"])
        return GBTClassifier(**kw)
    raise ValueError(f"unknown model {model}")


def fit_model(train: DataFrame, numeric: list[str], categorical: list[str], model: str, params: dict,
              seed: int = 42, early_stopping: bool = False, tol: float = 1e-9) -> PipelineModel:
    """Fit encoder and class-weighted classifier on ``train``.

    Logistic models are fitted by scaled steps that reach the minimum in a few
    passes; Spark ML's own solver, which takes many more on one-hot inputs,
    serves only rows of a single class.

    With ``early_stopping`` (boosting only) a seeded 12% of the rows is held
    out; growing numbers of rounds are fitted on the rest, the held-out loss
    of every round prefix is read with ``evaluateEachIteration``, and the
    model is cut back to the round at which 20 rounds in a row had brought
    no gain.
    """
    if early_stopping and model == "boosted_trees":
        flagged = holdout_flag(train, seed)
        fit_rows = flagged.filter(~F.col("_holdout")).drop("_holdout")
        held = flagged.filter(F.col("_holdout")).drop("_holdout")
        held = with_class_weights(held, class_weights(fit_rows))
        rounds = None
        for budget in BOOSTING_STEPS:
            fitted = fit_model(fit_rows, numeric, categorical, model, {**params, "max_rounds": budget}, seed)
            losses = fitted.stages[-1].evaluateEachIteration(fitted.stages[0].transform(held))
            rounds = rounds_with_patience(list(losses), BOOSTING_PATIENCE, final=budget >= BOOSTING_MAX_ROUNDS)
            if rounds is not None:
                return PipelineModel([fitted.stages[0], first_rounds(fitted.stages[-1], rounds)])
    weights = class_weights(train)
    data = with_class_weights(train, weights)
    n = sum(v["n"] for v in weights.values())
    if model == "logistic" and len(weights) == 2:
        encoder = FlightEncoder(numericCols=numeric, categoricalCols=categorical).fit(train)
        found = coefficients(train, LABEL, encoder, {c: v["weight"] for c, v in weights.items()}, float(params["C"]))
        return PipelineModel([encoder, logistic_model(classifier(model, params, n, seed, tol), found)])
    pipe = Pipeline(stages=[FlightEncoder(numericCols=numeric, categoricalCols=categorical),
                            classifier(model, params, n, seed, tol)])
    return pipe.fit(data)


def logistic_model(settings: LogisticRegression, found: np.ndarray) -> LogisticRegressionModel:
    """The Spark ML model with these coefficients, the intercept first."""
    context = SparkSession.active().sparkContext
    settings._transfer_params_to_java()
    fitted = context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        settings.uid, _py2java(context, DenseVector(found[1:])), float(found[0]))
    settings._java_obj.copyValues(fitted, context._jvm.org.apache.spark.ml.param.ParamMap())
    return settings._copyValues(LogisticRegressionModel(fitted))


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it stood after its first ``rounds`` rounds."""
    context, fitted = SparkSession.active().sparkContext, model._java_obj
    package = context._jvm.org.apache.spark.ml
    trees = context._gateway.new_array(package.regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    all_trees, all_weights = fitted.trees(), fitted.treeWeights()
    for i in range(rounds):
        trees[i], weights[i] = all_trees[i], all_weights[i]
    cut = package.classification.GBTClassificationModel(fitted.uid(), trees, weights, fitted.numFeatures(),
                                                        fitted.numClasses())
    fitted.copyValues(cut, package.param.ParamMap())
    return model._copyValues(GBTClassificationModel(cut))


def rounds_with_patience(losses: list[float], patience: int, final: bool = True) -> int | None:
    """Rounds kept: stop once ``patience`` rounds in a row bring no gain over the best loss.

    Returns None when the losses end before the rule fires and more rounds
    are allowed (``final`` False), so the caller fits a longer prefix.
    """
    best, best_i = float("inf"), 0
    for i, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            return i
    return len(losses) if final else None


def holdout_flag(df: DataFrame, seed: int, share: float = BOOSTING_HOLDOUT) -> DataFrame:
    """A seeded, content-keyed validation flag for early stopping."""
    from latewing.functions.hashing import seeded_key
    u = (F.abs(seeded_key(seed + 7, *ROW_KEY)) % 1_000_000) / 1_000_000.0
    return df.withColumn("_holdout", u < F.lit(share))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``p`` (probability of class 1) and ``prediction`` (1 when p > 0.5)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("p", p).withColumn("prediction", (F.col("p") > 0.5).cast("int"))


def test_metrics(scored: DataFrame, model_id: str, cutoff: float = 0.5) -> dict:
    """Test-row metrics at the default cut-off (late when p > cutoff)."""
    m = ev.binary_metrics(scored.withColumn("model_id", F.lit(model_id)), cutoff=cutoff).first()
    return m.asDict()


def f1_at(scored: DataFrame, cutoff: float, strict: bool = True) -> float:
    late = F.col("p") > cutoff if strict else F.col("p") >= cutoff
    row = scored.agg(*ev.confusion_aggs(late)).first()
    tp, fp, fn = row["tp"], row["fp"], row["fn"]
    return 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)


def draw_settings(model: str, n_iter: int, seed: int) -> list[dict]:
    """Seeded draws: log-uniform C for logistic, distinct grid points for trees."""
    rng = np.random.RandomState(seed)
    if model == "logistic":
        lo, hi = np.log10(LOGISTIC_C_RANGE[0]), np.log10(LOGISTIC_C_RANGE[1])
        return [{"C": float(10 ** rng.uniform(lo, hi))} for _ in range(n_iter)]
    space = FOREST_SPACE if model == "random_forest" else BOOSTING_SPACE
    keys = list(space)
    grid = list(itertools.product(*[space[k] for k in keys]))
    picks = rng.choice(len(grid), size=min(n_iter, len(grid)), replace=False)
    return [dict(zip(keys, grid[i])) for i in picks]


def effective_params(model: str, params: dict) -> tuple:
    """The settings the MLlib classifier actually uses (for boosting no L2 term, and the leaf cap by its depth)."""
    if model == "boosted_trees":
        return (params["learning_rate"], boosting_depth(params), params["min_samples_leaf"])
    return tuple(sorted(params.items()))


def prepared_inputs(train: DataFrame, numeric: list[str]) -> list[str]:
    """Numeric inputs kept after correlation pruning on these rows."""
    return [r["column_name"] for r in prune_correlated(train, numeric) if r["kept"]]


def random_search_cv(train_folds: DataFrame, numeric: list[str], categorical: list[str], model: str,
                     n_iter: int | None = None, seed: int = 42, parallelism: int = 6) -> list[dict]:
    """Score drawn settings by mean positive-class F1 over the folds in column ``fold``.

    Preparation (pruning, medians, scales, vocabulary, weights) is refitted on
    each fold's training rows. Returns one record per setting, the best
    (highest mean F1, ties to the lowest id) flagged.
    """
    from latewing.session import cut_lineage

    settings = draw_settings(model, n_iter or SEARCH_SIZES[model], seed)
    folds = sorted(r["fold"] for r in train_folds.select("fold").distinct().collect())
    if model == "logistic":
        scores = _penalty_scores(train_folds, folds, numeric, categorical, [s["C"] for s in settings], parallelism)
        return _search_records(settings, scores)
    # Preparation depends on the fold only, so each fold is encoded once and
    # checkpointed; every setting then fits just its classifier on it.
    prepared = {}
    for k in folds:
        fit_rows = train_folds.filter(F.col("fold") != k)
        held = train_folds.filter(F.col("fold") == k)
        kept = prepared_inputs(fit_rows, numeric)
        enc = FlightEncoder(numericCols=kept, categoricalCols=categorical).fit(fit_rows)
        weights = class_weights(fit_rows)
        n = sum(v["n"] for v in weights.values())
        enc_fit = cut_lineage(with_class_weights(enc.transform(fit_rows), weights).select("features", LABEL, WEIGHT))
        enc_held = cut_lineage(enc.transform(held).select("features", LABEL))
        prepared[k] = (enc_fit, enc_held, n)

    def fit_and_score(job):
        members, k = job
        enc_fit, enc_held, n = prepared[k]
        clf = classifier(model, settings[members[0]], n, seed, SEARCH_TOL).fit(enc_fit)
        scored = clf.transform(enc_held).withColumn("p", vector_to_array(F.col("probability"))[1])
        return [f1_at(scored, 0.5)] * len(members)

    def grow_and_score(job):
        members, k = job
        enc_fit, enc_held, n = prepared[k]
        return nested_f1(lambda params, band: classifier(model, params, n, seed + band).fit(enc_fit),
                         [settings[s] for s in members], growths[tuple(members)], enc_held, LABEL)

    if model == "random_forest":
        # Forests that are cuts of one another are grown once.
        growths = {tuple(members): bands for members, bands in shared_growths(settings)}
        groups, run = [list(members) for members in growths], grow_and_score
    else:
        # Settings that differ only in parameters the classifier ignores are one fit.
        same_fit: dict[tuple, list[int]] = {}
        for sid, params in enumerate(settings):
            same_fit.setdefault(effective_params(model, params), []).append(sid)
        groups, run = list(same_fit.values()), fit_and_score
    jobs = [(members, k) for members in groups for k in folds]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = [(sid, k, f1) for (members, k), f1s in zip(jobs, pool.map(run, jobs))
                   for sid, f1 in zip(members, f1s)]
    return _search_records(settings, [[f for s, k, f in sorted(results) if s == sid] for sid in range(len(settings))])


def _penalty_scores(train_folds: DataFrame, folds: list[int], numeric: list[str], categorical: list[str],
                    penalties: list[float], parallelism: int) -> list[list[float]]:
    """Held-out F1 by penalty and fold, all models fitted in shared passes."""
    def prepare(k):
        fit_rows = train_folds.filter(F.col("fold") != k)
        weights = class_weights(fit_rows)
        encoder = FlightEncoder(numericCols=prepared_inputs(fit_rows, numeric), categoricalCols=categorical).fit(fit_rows)
        return (Split(encoder, {c: v["weight"] for c, v in weights.items()}, [f for f in folds if f != k], k),
                sum(v["n"] for v in weights.values()))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        splits, sizes = zip(*pool.map(prepare, folds))
    found = split_confusions(train_folds, "fold", LABEL, list(splits), penalties, list(sizes))
    return [[2 * tp / (2 * tp + fp + fn) if tp else 0.0 for tp, fp, fn, _ in (counts[i].tolist() for counts in found)]
            for i in range(len(penalties))]


def _search_records(settings: list[dict], scores: list[list[float]]) -> list[dict]:
    """One record per setting with its fold scores; the highest mean, or the first of equal ones, is flagged."""
    out = []
    for sid, (params, f1s) in enumerate(zip(settings, scores)):
        out.append({"setting_id": sid, "params": json.dumps(params, sort_keys=True), "fold_f1": f1s,
                    "mean_f1": float(np.mean(f1s)) if f1s else 0.0})
    best = max(out, key=lambda r: (r["mean_f1"], -r["setting_id"]))
    for r in out:
        r["is_best"] = r["setting_id"] == best["setting_id"]
    return out


def slot_importances(model: PipelineModel) -> list[tuple[int, str, str, float]]:
    """(slot, feature, source column, importance) of a fitted forest, normalised to sum 1."""
    enc, clf = model.stages[0], model.stages[-1]
    imp = clf.featureImportances.toArray()
    slots = enc.slots()
    return [(s, name, src, float(imp[s]) if s < len(imp) else 0.0) for s, name, src in slots]


def logistic_coefficients(model: PipelineModel) -> list[tuple[int, str, float]]:
    """(slot, feature, coefficient) per slot, plus slot -1 'intercept'."""
    enc, clf = model.stages[0], model.stages[-1]
    coef = clf.coefficients.toArray()
    rows = [(s, name, float(coef[s])) for s, name, _ in enc.slots()]
    return rows + [(-1, "intercept", float(clf.intercept))]


def linear_factors_column(model: PipelineModel, k: int = 5):
    """Top-``k`` |x_i c_i| slots per row of the encoded ``features``, largest first, ties to lower slot."""
    enc, clf = model.stages[0], model.stages[-1]
    coef = [float(c) for c in clf.coefficients.toArray()]
    names = [name for _, name, _ in enc.slots()]
    # Each step of a chain of functions over whole arrays is computed once per row; names are looked up last.
    contributions = F.zip_with(vector_to_array(F.col("features")), F.array(*[F.lit(c) for c in coef]), lambda x, c: x * c)
    ranked = F.array_sort(F.transform(contributions, lambda v, i: F.struct(
        (-F.abs(v)).alias("neg_abs"), i.alias("slot"), v.alias("contribution"))))
    fnames = F.array(*[F.lit(n) for n in names])
    return F.transform(F.slice(ranked, 1, k), lambda s: F.struct(
        fnames[s["slot"]].alias("feature"), s["contribution"].alias("contribution"),
        F.when(s["contribution"] > 0, F.lit("increases")).otherwise(F.lit("decreases")).alias("direction")))
