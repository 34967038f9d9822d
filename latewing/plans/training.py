"""Feature preparation reports and the training jobs of the three delay classifiers.

Every job computes the weather-enriched flights once and stores them as Parquet
in the shared folder; splits and folds are then exact, seeded and independent
of partitioning, and all fits read those rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.operators import evaluate as ev
from latewing.operators import features as fe
from latewing.operators import models as ml
from latewing.operators import ranking
from latewing.plans import bundles
from latewing.plans.ingest import enriched_flights
from latewing.session import store_rows

SEED = 42
TEST_SHARE = 0.2
TUNE_SHARE = 0.15
TOP_K = 6
TOP_SLOTS = 25
BUNDLE_IDS = {"logistic": "logistic", "random_forest": "random_forest",
              "boosted_trees": "hist_gradient_boosting"}


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched flights reduced to model columns, stored once."""
    e = enriched_flights(spark, tables_dir)
    cols = ["source_file", "line_no", "is_delayed"] + [
        c for c in fe.BASE_NUMERIC + fe.CYCLIC_NUMERIC + fe.WEATHER_NUMERIC + fe.CATEGORICAL if c in e.columns]
    return store_rows(e.select(*cols), "training_rows")


def kept_numeric(df: DataFrame) -> tuple[list[str], list[str], list[dict]]:
    numeric, categorical = fe.feature_columns(df)
    pruned = fe.prune_correlated(df, numeric)
    return [r["column_name"] for r in pruned if r["kept"]], categorical, pruned


# ---- preparation reports, fitted on all enriched rows ----

def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered numeric and categorical inputs present in the enriched table."""
    return fe.feature_column_table(training_rows(spark, tables_dir))


def prune_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric inputs kept or dropped for near-collinearity with an earlier one."""
    rows = training_rows(spark, tables_dir)
    numeric, _ = fe.feature_columns(rows)
    return fe.prune_table(rows, fe.prune_correlated(rows, numeric))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fill value and NULL count of each kept numeric input."""
    rows = training_rows(spark, tables_dir)
    kept, _, _ = kept_numeric(rows)
    stats = fe.median_stats(rows, kept)
    return spark.createDataFrame([(c, s["median"], s["n_missing"]) for c, s in stats.items()],
                                 "column_name string, median double, n_missing bigint")


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, quartiles and scale of each kept numeric input after median filling."""
    rows = training_rows(spark, tables_dir)
    kept, _, _ = kept_numeric(rows)
    stats = fe.robust_stats(rows, fe.median_stats(rows, kept))
    return spark.createDataFrame([(c, s["median"], s["q25"], s["q75"], float(s["scale"])) for c, s in stats.items()],
                                 "column_name string, median double, q25 double, q75 double, scale double")


def capped_one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-to-slot vocabulary of each categorical input."""
    rows = training_rows(spark, tables_dir)
    return fe.vocabulary_table(rows, fe.vocabulary(rows, list(fe.CATEGORICAL)))


def _fitted_encoder(rows: DataFrame):
    kept, categorical, _ = kept_numeric(rows)
    return fe.FlightEncoder(numericCols=kept, categoricalCols=categorical).fit(rows)


def feature_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and source column of every feature-vector position."""
    enc = _fitted_encoder(training_rows(spark, tables_dir))
    return spark.createDataFrame(enc.slots(), "slot int, feature string, source_column string")


def encoded_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input vector of every enriched flight, as an array of doubles."""
    rows = training_rows(spark, tables_dir)
    enc = _fitted_encoder(rows)
    return enc.with_feature_array(rows).select("source_file", "line_no", "is_delayed", "features")


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class weights N / (2 n) that make both classes count equally."""
    w = fe.class_weights(training_rows(spark, tables_dir))
    return spark.createDataFrame([(int(k), v["n"], v["weight"]) for k, v in w.items()],
                                 "is_delayed int, n bigint, weight double")


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded test / tune / train split keeping the late share in each part."""
    rows = training_rows(spark, tables_dir)
    return ranking.stratified_split(rows, "is_delayed", ml.ROW_KEY, seed, TEST_SHARE, TUNE_SHARE).select(
        "source_file", "line_no", "is_delayed", "split")


def cv_folds(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Three stratified folds over the training part of the split."""
    train, _, _ = split_parts(training_rows(spark, tables_dir), with_tune=True, seed=seed)
    return ranking.fold_assignment(train, "is_delayed", ml.ROW_KEY, seed).select(
        "source_file", "line_no", "is_delayed", "fold")


def sample_rows(spark: SparkSession, tables_dir: str, n: int | None = 5000, seed: int = SEED) -> DataFrame:
    """Exactly n processed flights drawn without replacement, reproducibly."""
    from latewing.plans.ingest import processed_flights
    processed = processed_flights(spark, tables_dir)
    return ranking.sample_rows(processed, n, seed, identity=ml.ROW_KEY).select(
        "source_file", "line_no", "FL_DATE", "OP_CARRIER", "ORIGIN", "DEST", "is_delayed")


# ---- training ----

def split_parts(rows: DataFrame, with_tune: bool, seed: int = SEED):
    """Stored (train, tune, test) parts; tune is empty without a tune share."""
    split = store_rows(ranking.stratified_split(rows, "is_delayed", ml.ROW_KEY, seed, TEST_SHARE,
                                                TUNE_SHARE if with_tune else 0.0), "split_parts")
    part = {s: split.filter(F.col("split") == s).drop("split") for s in ("train", "tune", "test")}
    return part["train"], part["tune"], part["test"]


def _metrics_row(model_id: str, scored_test: DataFrame, n_train: int) -> dict:
    m = ml.test_metrics(scored_test, model_id)
    return {"model_id": model_id, "accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"],
            "f1": m["f1"], "n_train": int(n_train), "n_test": int(m["n"]), "delay_rate_test": m["delay_rate"]}


def fit_untuned(spark: SparkSession, tables_dir: str, model: str, seed: int = SEED):
    """Fit a model with its untuned settings on the training part; returns the pieces."""
    rows = training_rows(spark, tables_dir)
    numeric, categorical = fe.feature_columns(rows)
    train, tune, test = split_parts(rows, with_tune=(model != "logistic"), seed=seed)
    kept = ml.prepared_inputs(train, numeric)
    params = {"logistic": ml.LOGISTIC_DEFAULT, "random_forest": ml.FOREST_DEFAULT,
              "boosted_trees": ml.BOOSTING_DEFAULT}[model]
    fitted = ml.fit_model(train, kept, categorical, model, params, seed, early_stopping=(model == "boosted_trees"))
    return fitted, kept, categorical, train, tune, test


_METRIC_SCHEMA = ("model_id string, accuracy double, precision double, recall double, f1 double, "
                  "n_train bigint, n_test bigint, delay_rate_test double")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untuned class-balanced logistic regression (C = 1) and its test metrics."""
    fitted, _, _, train, _, test = fit_untuned(spark, tables_dir, "logistic")
    row = _metrics_row("logistic", ml.predict(fitted, test), train.count())
    return spark.createDataFrame([row], _METRIC_SCHEMA)


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untuned class-balanced random forest and its test metrics."""
    fitted, _, _, train, _, test = fit_untuned(spark, tables_dir, "random_forest")
    row = _metrics_row("random_forest", ml.predict(fitted, test), train.count())
    return spark.createDataFrame([row], _METRIC_SCHEMA)


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untuned class-balanced boosted trees with early stopping, test metrics and rounds kept."""
    fitted, _, _, train, _, test = fit_untuned(spark, tables_dir, "boosted_trees")
    row = _metrics_row("hist_gradient_boosting", ml.predict(fitted, test), train.count())
    row["rounds"] = int(fitted.stages[-1].getNumTrees)
    return spark.createDataFrame([row], "rounds int, " + _METRIC_SCHEMA).select(
        "model_id", "rounds", "accuracy", "precision", "recall", "f1", "n_train", "n_test", "delay_rate_test")


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The penalised (C = 1) class-balanced logistic fit on all enriched rows, per slot."""
    rows = training_rows(spark, tables_dir)
    kept, categorical, _ = kept_numeric(rows)
    fitted = ml.fit_model(rows, kept, categorical, "logistic", ml.LOGISTIC_DEFAULT)
    return spark.createDataFrame(ml.logistic_coefficients(fitted), "slot int, feature string, coefficient double")


def random_search_cv(spark: SparkSession, tables_dir: str, model: str = "logistic", seed: int = SEED) -> DataFrame:
    """Cross-validated positive-class F1 of randomly drawn settings, best flagged."""
    rows = training_rows(spark, tables_dir)
    numeric, categorical = fe.feature_columns(rows)
    train, _, _ = split_parts(rows, with_tune=(model != "logistic"), seed=seed)
    folds = store_rows(ranking.fold_assignment(train, "is_delayed", ml.ROW_KEY, seed), "folds")
    res = ml.random_search_cv(folds, numeric, categorical, model, seed=seed)
    return spark.createDataFrame([(r["setting_id"], r["params"], r["fold_f1"], r["mean_f1"], r["is_best"])
                                  for r in res],
                                 "setting_id int, params string, fold_f1 array<double>, mean_f1 double, is_best boolean")


def train_evaluate(spark: SparkSession, tables_dir: str, model: str, tune: bool = True, seed: int = SEED,
                   n_iter: int | None = None, top_k: int = TOP_K, bundle_dir: str | None = None) -> dict:
    """The training job of one model: split, tune, fit, cut-off, evaluate, explain, save.

    Returns the result row and the paths of the saved bundle and of the comparison of all models.
    """
    rows = training_rows(spark, tables_dir)
    numeric, categorical = fe.feature_columns(rows)
    missing = [c for c in numeric + categorical if c not in rows.columns]
    if missing:
        raise ValueError(f"Missing model input columns {missing}")
    with_tune = model != "logistic"
    train, tune_rows, test = split_parts(rows, with_tune, seed)
    n_train = train.count()
    kept = ml.prepared_inputs(train, numeric)
    best_params = None
    params = {"logistic": ml.LOGISTIC_DEFAULT, "random_forest": ml.FOREST_DEFAULT,
              "boosted_trees": ml.BOOSTING_DEFAULT}[model]
    if tune:
        folds = store_rows(ranking.fold_assignment(train, "is_delayed", ml.ROW_KEY, seed), "folds")
        search = ml.random_search_cv(folds, numeric, categorical, model, n_iter, seed)
        best_params = json.loads(next(r for r in search if r["is_best"])["params"])
        params = best_params
    fitted = ml.fit_model(train, kept, categorical, model, params, seed,
                          early_stopping=(model == "boosted_trees" and not tune))
    model_id = BUNDLE_IDS[model]
    scored_test = ml.predict(fitted, test).withColumn("model_id", F.lit(model_id))
    row = _metrics_row(model_id, scored_test, n_train)
    root = bundle_dir or bundles.bundle_root(spark, tables_dir)
    reports = {}
    threshold = None
    if with_tune:
        sweep = ev.threshold_sweep(ml.predict(fitted, tune_rows).withColumn("model_id", F.lit(model_id)))
        threshold = ev.best_cutoff(sweep)
        row["threshold"] = threshold
        row["tuned_f1"] = ml.f1_at(scored_test, threshold, strict=False)
    if model == "logistic":
        row["best_C"] = float(params["C"])
        reports["classification_report"] = ev.classification_report(scored_test)
    if model == "random_forest":
        imp = ml.slot_importances(fitted)
        reports = _forest_reports(spark, imp, train, test, numeric, categorical, row["f1"], top_k, seed)
    path = bundles.save_bundle(spark, root, model_id, fitted, kept, categorical, row, best_params, threshold,
                               scored_test, reports)
    return {"row": row, "bundle": path, "comparison": _write_comparison(spark, root)}


def top_importance_rows(imp: list[tuple], k: int = TOP_SLOTS) -> list[tuple]:
    ranked = sorted(imp, key=lambda r: (-r[3], r[0]))[:k]
    return [(i + 1, s, name, v) for i, (s, name, _, v) in enumerate(ranked)]


def column_importance_rows(imp: list[tuple]) -> list[tuple]:
    sums: dict[str, float] = {}
    for _, _, src, v in imp:
        sums[src] = sums.get(src, 0.0) + v
    ranked = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))
    return [(i + 1, c, v) for i, (c, v) in enumerate(ranked)]


def _forest_reports(spark, imp, train, test, numeric, categorical, full_f1, top_k, seed) -> dict[str, DataFrame]:
    cols = column_importance_rows(imp)
    top = [c for _, c, _ in cols[:top_k]]
    t_num = [c for c in numeric if c in top]
    t_cat = [c for c in categorical if c in top]
    kept = ml.prepared_inputs(train, t_num)
    reduced = ml.fit_model(train, kept, t_cat, "random_forest", ml.FOREST_DEFAULT, seed)
    m = ml.test_metrics(ml.predict(reduced, test), "random_forest_top_k")
    return {
        "top_importances": spark.createDataFrame(
            top_importance_rows(imp), "place int, slot int, feature string, importance double"),
        "column_importances": spark.createDataFrame(cols, "place int, column_name string, importance double"),
        "top_k_retrain": spark.createDataFrame(
            [(top, m["accuracy"], m["precision"], m["recall"], m["f1"], abs(full_f1 - m["f1"]), int(train.count()),
              int(m["n"]))],
            "top_columns array<string>, accuracy double, precision double, recall double, f1 double, f1_gap double, "
            "n_train bigint, n_test bigint"),
    }


def _write_comparison(spark: SparkSession, root: str) -> str:
    rows = []
    for model_id in bundles.MODEL_ORDER:
        b = bundles.load_bundle(spark, root, model_id)
        if b is None:
            continue
        m = b["metrics"]
        rows.append((model_id, m.get("f1"), m.get("accuracy"), m.get("precision"), m.get("recall"),
                     m.get("tuned_f1"), b["threshold"]))
    path = f"{root}/reports/comparison"
    spark.createDataFrame(rows, "model_id string, f1 double, accuracy double, precision double, recall double, "
                                "tuned_f1 double, threshold double").write.mode("overwrite").parquet(path)
    return path


def train_evaluate_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic training job; one row of test metrics and the chosen C."""
    r = train_evaluate(spark, tables_dir, "logistic")["row"]
    return spark.createDataFrame([r], "best_C double, " + _METRIC_SCHEMA).select(
        "model_id", "best_C", "accuracy", "precision", "recall", "f1", "n_train", "n_test", "delay_rate_test")


_TREE_SCHEMA = ("model_id string, accuracy double, precision double, recall double, f1 double, threshold double, "
                "tuned_f1 double, n_train bigint, n_test bigint, delay_rate_test double")


def train_evaluate_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest training job; one row of test metrics, cut-off and tuned F1."""
    r = train_evaluate(spark, tables_dir, "random_forest")["row"]
    return spark.createDataFrame([r], _TREE_SCHEMA)


def train_evaluate_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boosting training job; one row of test metrics, cut-off and tuned F1."""
    r = train_evaluate(spark, tables_dir, "boosted_trees")["row"]
    return spark.createDataFrame([r], _TREE_SCHEMA)
