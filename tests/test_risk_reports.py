"""Calibration, input drift, error analysis and stored CSV tables on small rows worked out by hand."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from latewing.operators import calibration, drift
from latewing.plans import ingest, requests, score_log
from latewing.sources.sinks import read_csv_table, write_table

LOG = "request_id bigint, model_id string, model_threshold double, p double, is_delayed int"


def _best_rising_fit(rows):
    """For each score, the largest of the smallest late shares of the score ranges around it."""
    def share(a, b):
        return sum(late for _, late, _ in rows[a:b + 1]) / sum(n for _, _, n in rows[a:b + 1])

    return {rows[i][0]: max(min(share(a, b) for b in range(i, len(rows))) for a in range(i + 1)) for i in range(len(rows))}


def test_calibration_is_the_best_rising_fit(spark):
    rnd = random.Random(3)
    log = [(i, m, 0.5, rnd.randrange(12) / 12, int(rnd.random() < 0.4)) for m in ("a", "b") for i in range(80)]
    log += [(900, "a", 0.5, None, 1), (901, "b", 0.5, 0.3, None), (902, "one", 0.5, 0.7, 1)]
    got = calibration.calibrate_probabilities(spark.createDataFrame(log, LOG)).collect()
    for model in ("a", "b", "one"):
        kept = sorted((p, y) for _, m, _, p, y in log if m == model and p is not None and y is not None)
        groups = [(p, [y for _, y in g]) for p, g in itertools.groupby(kept, key=lambda r: r[0])]
        want = _best_rising_fit([(p, sum(ys), len(ys)) for p, ys in groups])
        assert {r.p: pytest.approx(r.calibrated_p) for r in got if r.model_id == model} == want
    assert calibration.calibrate_probabilities(spark.createDataFrame([], LOG)).count() == 0


def test_errors_count_every_log_row_once_per_dimension(spark):
    features = spark.createDataFrame([(1, "AA", 6.5, 0.0), (2, "BB", 6.0, None)],
                                     "request_id bigint, OP_CARRIER string, dep_hour double, w_prcp double")
    log = spark.createDataFrame([(1, "m", 0.4, 0.4, 0), (1, "m", 0.4, 0.3, 1), (2, "m", 0.4, 0.9, 1), (7, "m", 0.4, 0.9, 1)], LOG)
    got = {(r.dimension, r.value): (r.n, r.missed, r.false_alarms, r.f1)
           for r in calibration.error_analysis(log, features).collect()}
    assert got == {("carrier", "AA"): (2, 1, 1, 0.0), ("carrier", "BB"): (1, 0, 0, 1.0), ("carrier", None): (1, 0, 0, 1.0),
                   ("hour", "6"): (3, 1, 1, 0.5), ("hour", None): (1, 0, 0, 1.0), ("weather", "dry"): (2, 1, 1, 0.0),
                   ("weather", "unknown"): (1, 0, 0, 1.0), ("weather", None): (1, 0, 0, 1.0)}


def _inputs(spark, rows):
    rest = [F.lit(None).cast("double").alias(c) for c in drift.NUMERIC if c != "dep_hour"]
    return spark.createDataFrame(rows, "dep_hour double, OP_CARRIER string").select(
        "*", *rest, F.lit("JFK").alias("ORIGIN"), F.lit(None).cast("string").alias("DEST"))


def test_drift_distances(spark):
    train = _inputs(spark, [(1.0, "AA"), (2.0, "AA"), (3.0, "BB"), (None, None)])
    serve = _inputs(spark, [(2.0, "AA"), (9.0, "CC")])
    got = {r.column_name: r for r in drift.input_drift(train, serve).collect()}
    assert set(got) == {*drift.NUMERIC, "OP_CARRIER", "ORIGIN", "DEST"}
    assert got["dep_hour"].distance == pytest.approx(0.5) and got["dep_hour"].missing_train == 0.25
    assert got["OP_CARRIER"].distance == pytest.approx(0.5) and got["ORIGIN"].distance == 0
    assert got["DEST"].distance is None and (got["DEST"].n_train, got["DEST"].missing_serve) == (0, 1.0)
    none = {r.column_name: r for r in drift.input_drift(train, serve.limit(0)).collect()}
    assert none["dep_hour"].distance is None and none["dep_hour"].missing_serve is None and none["dep_hour"].n_serve == 0


def test_csv_tables_keep_every_value(spark, tmp_path):
    # Carrier texts are made up to hold everything that CSV treats specially.
    texts = ["", None, " AA ", 'a "b", c', "two\nlines", "cr\r\nlf", "é✈", "\\", '"', ",", "null", "#x"]
    rows = spark.createDataFrame([(0.1 + i / 3, t, i) for i, t in enumerate(texts)], "dep_hour double, OP_CARRIER string, month int")
    for _ in range(2):
        write_table(rows, str(tmp_path / "flights"), "csv")
    back = read_csv_table(spark, str(tmp_path / "flights"), ingest.PROFILED_COLUMNS)
    assert back.columns == ["dep_hour", "month", "OP_CARRIER"]
    assert sorted(map(tuple, back.select(*rows.columns).collect()), key=lambda r: r[2]) == [tuple(r) for r in rows.collect()]


def test_stored_flights_equal_the_written_ones(spark, odd_dir):
    stored = ingest.scan_processed_flights(spark, odd_dir)
    flights = ingest.enriched_flights(spark, odd_dir).select(*stored.columns)
    assert stored.count() == flights.count() > 0 and stored.exceptAll(flights).count() == 0


def test_reports_run_on_stored_tables(spark, odd_dir):
    assert requests.input_drift(spark, odd_dir).count() == 17
    assert score_log.error_analysis(spark, odd_dir).count() > 0
