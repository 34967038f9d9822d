"""Model invariants: the logistic optimum, encoder persistence, bounded probabilities."""

import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from latewing.operators import features as fe
from latewing.operators import logistic_splits
from latewing.operators import models as ml


def _frame(spark, n=600, seed=3):
    # Made-up flights with a planted signal on hour and carrier.
    rng = np.random.RandomState(seed)
    hour = rng.uniform(0, 24, n)
    carrier = rng.choice(["AA", "DL", "UA"], n)
    dist = rng.uniform(100, 2500, n)
    z = -2.0 + 0.12 * hour + np.where(carrier == "UA", 0.8, 0.0)
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = [(f"f{i % 3}", i, int(y[i]), float(hour[i]), float(dist[i]) if i % 17 else None, str(carrier[i]))
            for i in range(n)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, is_delayed int, dep_hour double, "
                                       "DISTANCE double, OP_CARRIER string")


def _newton(x, y, v, c, iters=50):
    xb = np.hstack([np.ones((x.shape[0], 1)), x])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1]) / c
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (v * (p - y)) + reg @ w
        hess = xb.T @ (xb * (v * p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_matches_newton_solve(spark):
    df = _frame(spark)
    model = ml.fit_model(df, ["dep_hour", "DISTANCE"], ["OP_CARRIER"], "logistic", {"C": 1.0})
    enc = model.stages[0]
    pdf = enc.transform(fe.with_class_weights(df, fe.class_weights(df))).select(
        "features", "is_delayed", "weight").toPandas()
    x = np.vstack([v.toArray() for v in pdf["features"]])
    w = _newton(x, pdf["is_delayed"].to_numpy(float), pdf["weight"].to_numpy(float), 1.0)
    clf = model.stages[-1]
    got = np.concatenate([[clf.intercept], clf.coefficients.toArray()])
    assert np.allclose(got, w, rtol=1e-4, atol=1e-6)


def test_logistic_reaches_the_minimum_for_rare_levels(spark):
    # A few made-up carriers fly only once, so their coefficients hardly change the loss.
    df = _frame(spark, 4000).withColumn("OP_CARRIER", F.when(F.col("line_no") < 12, F.concat(F.lit("rare"), "line_no"))
                                        .otherwise(F.col("OP_CARRIER")))
    model = ml.fit_model(df, ["dep_hour", "DISTANCE"], ["OP_CARRIER"], "logistic", {"C": 20.0})
    pdf = model.stages[0].transform(fe.with_class_weights(df, fe.class_weights(df))).select(
        "features", "is_delayed", "weight").toPandas()
    w = _newton(np.vstack([v.toArray() for v in pdf["features"]]), pdf["is_delayed"].to_numpy(float),
                pdf["weight"].to_numpy(float), 20.0)
    got = np.concatenate([[model.stages[-1].intercept], model.stages[-1].coefficients.toArray()])
    assert np.allclose(got, w, rtol=1e-4, atol=1e-6)


def test_logistic_passes_read_a_few_blocks_instead_of_rows(spark):
    df = _frame(spark, 4000).coalesce(1)
    stored = logistic_splits._stored(df.withColumn("part", F.lit(0)), "part", "is_delayed", ["dep_hour"],
                                     {"OP_CARRIER": {"AA": 0, "DL": 1}})
    blocks = stored.select(F.length("labels") / 4, F.length("numbers") / 8, F.length("levels") / 4).collect()
    assert len(blocks) <= 4 and [sum(column) for column in zip(*blocks)] == [4000] * 3


def test_linear_factors_unpack_each_vector_once(spark):
    df = _frame(spark)
    model = ml.fit_model(df, ["dep_hour", "DISTANCE"], ["OP_CARRIER"], "logistic", {"C": 1.0})
    found = model.stages[0].transform(df).select("features", ml.linear_factors_column(model, 2).alias("factors"))
    assert found._jdf.queryExecution().analyzed().toString().count("UDF(features") == 1
    names, coef = [name for _, name, _ in model.stages[0].slots()], model.stages[-1].coefficients.toArray()
    for r in found.limit(20).collect():
        parts = r.features.toArray() * coef
        top = sorted(range(len(parts)), key=lambda i: (-abs(parts[i]), i))[:2]
        assert [tuple(f) for f in r.factors] == [
            (names[i], parts[i], "increases" if parts[i] > 0 else "decreases") for i in top]


def test_pipeline_roundtrip_and_probabilities(spark, tmp_path):
    df = _frame(spark)
    model = ml.fit_model(df, ["dep_hour", "DISTANCE"], ["OP_CARRIER"], "logistic", {"C": 1.0})
    a = ml.predict(model, df)
    path = str(tmp_path / "bundle")
    model.write().overwrite().save(path)
    b = ml.predict(PipelineModel.load(path), df)
    pa = [r.p for r in a.orderBy("line_no").collect()]
    pb = [r.p for r in b.orderBy("line_no").collect()]
    assert pa == pb and all(0.0 <= p <= 1.0 for p in pa)


def test_vocabulary_cap_and_unseen(spark):
    rows = [(f"L{i:02d}",) for i in range(60) for _ in range(60 - i)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "c string")
    vocab = fe.vocabulary(df, ["c"], 50)
    kept = [v for v in vocab if not v["infrequent"]]
    assert len(kept) == 49 and {v["slot"] for v in vocab if v["infrequent"]} == {49}
    enc = fe.FlightEncoder(numericCols=[], categoricalCols=["c"]).fit(df)
    unseen = spark.createDataFrame([("ZZZ",), ("L59",), ("L00",)], "c string")
    arrs = [r.features for r in enc.with_feature_array(unseen).collect()]
    assert sum(arrs[0]) == 0.0 and arrs[1][49] == 1.0 and arrs[2][0] == 1.0


def test_encoded_vectors_are_sparse_and_equal_the_arrays(spark, monkeypatch):
    df = spark.createDataFrame([(f"L{i % 30:02d}", float(i)) for i in range(90)], "c string, x double")
    enc = fe.FlightEncoder(numericCols=["x"], categoricalCols=["c"]).fit(df)
    rows = enc.transform(enc.with_feature_array(df, "plain")).select("x", "features", "plain").collect()
    assert len(rows) == 90 and all(isinstance(r.features, SparseVector) for r in rows)
    assert all(r.features.toArray().tolist() == r.plain for r in rows)
    assert enc.transform(df.limit(0)).count() == 0
    monkeypatch.setattr(fe, "MAX_BROADCAST_LEVELS", 5)
    shuffled = enc.transform(df).select("x", "features").collect()
    assert {r.x: r.features for r in shuffled} == {r.x: r.features for r in rows}


def test_prune_chain_rule(spark):
    # a~b and b~c are above 0.9, a~c below: b and c are both dropped.
    rng = np.random.RandomState(0)
    a = rng.normal(size=4000)
    b = a + 0.35 * rng.normal(size=4000)
    c = b + 0.35 * rng.normal(size=4000)
    r = np.corrcoef([a, b, c])
    assert r[0, 1] > 0.9 and r[1, 2] > 0.9 and r[0, 2] < 0.9
    df = spark.createDataFrame([(float(x), float(y), float(z)) for x, y, z in zip(a, b, c)], "a double, b double, c double")
    res = {r["column_name"]: r["kept"] for r in fe.prune_correlated(df, ["a", "b", "c"])}
    assert res == {"a": True, "b": False, "c": False}


def test_rounds_with_patience():
    losses = [5, 4, 3] + [3.5] * 25
    assert ml.rounds_with_patience(losses, 20) == 23
    assert ml.rounds_with_patience([3, 2, 1], 20) == 3
    assert ml.rounds_with_patience([3, 2, 1], 20, final=False) is None


def test_random_search_records(spark):
    from latewing.operators import ranking
    df = _frame(spark, n=400)
    folds = ranking.fold_assignment(df, "is_delayed", ml.ROW_KEY, 5)
    res = ml.random_search_cv(folds, ["dep_hour", "DISTANCE"], ["OP_CARRIER"], "logistic", n_iter=3, seed=42,
                              parallelism=2)
    assert [r["setting_id"] for r in res] == [0, 1, 2]
    assert sum(r["is_best"] for r in res) == 1
    for r in res:
        assert len(r["fold_f1"]) == 3 and r["mean_f1"] == pytest.approx(sum(r["fold_f1"]) / 3)
        assert 1e-4 <= json.loads(r["params"])["C"] <= 1e2
    best = max(res, key=lambda r: (r["mean_f1"], -r["setting_id"]))
    assert best["is_best"]


def test_boosted_trees_keep_their_leaf_cap(spark):
    for depth in ml.BOOSTING_SPACE["max_depth"]:
        for leaves in ml.BOOSTING_SPACE["max_leaf_nodes"]:
            params = {**ml.BOOSTING_DEFAULT, "max_depth": depth, "max_leaf_nodes": leaves}
            used = ml.classifier("boosted_trees", params, 100).getMaxDepth()
            assert 2 ** used <= leaves and (used == depth or 2 ** (used + 1) > leaves)


def test_pair_moments_copy_no_rows_and_keep_constants_undefined(spark, monkeypatch):
    from latewing.operators import profile
    monkeypatch.delattr(profile.F, "inline")  # would unfold each row into one per pair
    rng = np.random.RandomState(1)
    x, y = rng.normal(1e6, 1, 500), rng.normal(size=500)
    rows = [(float(a), float(b) if i % 3 else None, 0.1 if i % 3 else 0.3, None) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double, c double, empty double").repartition(5)
    pairs = [("x", "y"), ("y", "c"), ("x", "empty")]
    found = profile.pair_moments(df, pairs)
    both = np.arange(500) % 3 != 0
    assert found["x", "y"]["n"] == both.sum()
    assert profile.pearson(found["x", "y"]) == pytest.approx(np.corrcoef(x[both], y[both])[0, 1])
    assert found["y", "c"]["vy"] == 0.0 and profile.pearson(found["y", "c"]) is None
    assert found["x", "empty"] == {"n": 0, "cov": None, "vx": None, "vy": None}


def _search(spark, df, n_iter):
    from latewing.operators import ranking
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    folds = ranking.fold_assignment(df, "is_delayed", ml.ROW_KEY, 5).localCheckpoint()
    found = ml.random_search_cv(folds, ["dep_hour", "DISTANCE"], ["OP_CARRIER"], "logistic", n_iter=n_iter)
    return folds, found, len(tracker.getJobIdsForGroup(None)) - before


def test_logistic_search_shares_its_passes_and_scores_as_single_fits(spark):
    df = _frame(spark, n=900)
    _, _, few = _search(spark, df, 2)
    folds, found, many = _search(spark, df, 12)
    assert many <= few + 15
    for r in found[:2]:
        for k in range(3):
            one = ml.fit_model(folds.where(f"fold != {k}"), ["dep_hour", "DISTANCE"], ["OP_CARRIER"], "logistic", json.loads(r["params"]))
            assert r["fold_f1"][k] == pytest.approx(ml.f1_at(ml.predict(one, folds.where(f"fold = {k}")), 0.5), abs=0.005)


def test_encoding_builds_no_value_by_value_loop(spark):
    rows = [("a", 1.0), ("b", 2.0), (None, 3.0)] * 9
    df = spark.createDataFrame(rows, "c string, x double")
    enc = fe.FlightEncoder(numericCols=["x"], categoricalCols=["c"]).fit(df)
    unseen = spark.createDataFrame([("new", None), ("b", 2.0), (None, 3.0)], "c string, x double")
    for out in (enc.transform(unseen), enc.with_feature_array(unseen)):
        assert "lambdafunction" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert [r.features for r in enc.with_feature_array(unseen).collect()] == [[0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0], [0.5, 0.0, 0.0, 1.0]]
    assert [r.features.toArray().tolist() for r in enc.transform(unseen).collect()] == [
        [0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0], [0.5, 0.0, 0.0, 1.0]]
    assert enc.transform(unseen).schema["features"].metadata == {"ml_attr": {"num_attrs": 4}}
