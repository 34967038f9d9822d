"""Models cut back from larger ones: equal to models fitted at that size."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from latewing.operators import models as ml


@pytest.fixture(scope="module")
def encoded(spark):
    rng = np.random.RandomState(5)
    x = np.column_stack([rng.uniform(0, 24, 900), rng.normal(size=900), rng.randint(0, 2, 900)])
    y = (rng.uniform(size=900) < 1 / (1 + np.exp(2 - 0.15 * x[:, 0] - x[:, 2] * x[:, 1]))).astype(int)
    rows = [(Vectors.dense(*map(float, r)), int(t), 1.0 + 0.5 * int(t)) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, ["features", ml.LABEL, ml.WEIGHT]).coalesce(1).cache()


def _forest(trees, depth, leaf=5):
    return {"n_estimators": trees, "max_depth": depth, "min_samples_leaf": leaf, "max_features": "sqrt"}


def _probabilities(model, df):
    return np.array([r.p for r in model.transform(df).select(vector_to_array("probability")[1].alias("p")).collect()])


def test_boosted_model_cut_back_equals_a_shorter_fit(spark, encoded, tmp_path):
    params = {**ml.BOOSTING_DEFAULT, "max_depth": 3}
    long = ml.classifier("boosted_trees", {**params, "max_rounds": 7}, 900).fit(encoded)
    short = ml.classifier("boosted_trees", {**params, "max_rounds": 3}, 900).fit(encoded)
    cut = ml.first_rounds(long, 3)
    assert cut.getNumTrees == 3 and long.getNumTrees == 7
    assert np.allclose(_probabilities(cut, encoded), _probabilities(short, encoded))
    cut.write().save(str(tmp_path / "cut"))
    again = type(cut).load(str(tmp_path / "cut"))
    assert np.array_equal(_probabilities(again, encoded), _probabilities(cut, encoded))
