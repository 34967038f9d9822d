"""Classifier evaluation over tables of scores: metrics, reports, cut-off sweeps.

Input is any table with a model id, a probability ``p`` and the outcome.
Every metric is a grouped aggregate of conditional counts per model, so one
pass over the scores serves all cut-offs of a sweep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CUTOFF = 0.5
# Cut-offs tried by the sweep: (20 + i) / 100 for i = 0..50.
SWEEP_CUTOFFS = tuple((20 + i) / 100 for i in range(51))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_aggs(late: Column, label: str = "is_delayed", prefix: str = "") -> list[Column]:
    y = F.col(label) == 1
    return [F.count_if(late & y).alias(f"{prefix}tp"), F.count_if(late & ~y).alias(f"{prefix}fp"),
            F.count_if(~late & y).alias(f"{prefix}fn"), F.count_if(~late & ~y).alias(f"{prefix}tn")]


def metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    n = tp + fp + fn + tn
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {"accuracy": _ratio(tp + tn, n), "precision": precision, "recall": recall,
            "f1": _ratio(2 * tp, 2 * tp + fp + fn)}


def scored_rows(scores: DataFrame, label: str = "is_delayed") -> DataFrame:
    """Rows with both a probability and a known outcome."""
    return scores.filter(F.col("p").isNotNull() & F.col(label).isNotNull())


def binary_metrics(scores: DataFrame, cutoff: float = DEFAULT_CUTOFF, group: str = "model_id",
                   label: str = "is_delayed") -> DataFrame:
    """Accuracy and late-class precision, recall and F1 per model; late when p > cutoff."""
    rows = scored_rows(scores, label)
    agg = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("delay_rate"),
                                  *confusion_aggs(F.col("p") > F.lit(cutoff), label))
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return agg.select(group, "n", *[v.alias(k) for k, v in m.items()],
                      F.col("delay_rate").cast("double").alias("delay_rate"))


def classification_report(scores: DataFrame, cutoff: float = DEFAULT_CUTOFF, group: str = "model_id",
                          label: str = "is_delayed") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    rows = scored_rows(scores, label)
    agg = rows.groupBy(group).agg(*confusion_aggs(F.col("p") > F.lit(cutoff), label))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * tp, 2 * tp + fp + fn), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n)
    null = F.lit(None).cast("double")
    structs = [
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                 _ratio(tp + tn, n).alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wavg(p0, p1).alias("precision"),
                 wavg(r0, r1).alias("recall"), wavg(f1_0, f1_1).alias("f1"), n.alias("support")),
    ]
    return agg.select(group, F.inline(F.array(*structs)))


def threshold_sweep(scores: DataFrame, cutoffs=SWEEP_CUTOFFS, group: str = "model_id",
                    label: str = "is_delayed") -> DataFrame:
    """Metrics at every cut-off (late when p >= t) and the best cut-off per model.

    Each score is reduced to its bin, the number of cut-offs at or below it,
    and counted per (model, bin, label) in one partial aggregate. That table
    has at most 52 rows per model; expanding each bin over the cut-offs it
    reaches gives the confusion counts of every cut-off. The best cut-off has
    the highest F1, ties to the lowest; when every F1 is 0 it is 0.5.
    """
    rows = scored_rows(scores, label)
    cuts = F.array(*[F.lit(float(t)) for t in cutoffs])
    bin_ = F.size(F.filter(cuts, lambda t: t <= F.col("p")))
    y = F.col(label) == 1
    per_bin = rows.groupBy(group, bin_.alias("_bin")).agg(F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg"))
    expanded = per_bin.select(group, "_pos", "_neg", "_bin",
                              F.explode(F.sequence(F.lit(0), F.lit(len(cutoffs) - 1))).alias("_i"))
    late = F.col("_i") < F.col("_bin")
    counts = expanded.groupBy(group, "_i").agg(
        F.sum(F.when(late, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(late, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~late, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~late, F.col("_neg")).otherwise(0)).alias("tn"))
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    long = counts.select(group, F.element_at(cuts, F.col("_i") + 1).alias("cutoff"),
                         m["precision"].alias("precision"), m["recall"].alias("recall"), m["f1"].alias("f1"),
                         m["accuracy"].alias("accuracy"))
    w = Window.partitionBy(group)
    long = long.select("*", F.max("f1").over(w).alias("_best_f1"))
    long = long.select("*", F.min(F.when(F.col("f1") == F.col("_best_f1"), F.col("cutoff"))).over(w).alias("_first"))
    is_best = F.when(F.col("_best_f1") > 0, F.col("cutoff") == F.col("_first")).otherwise(F.col("cutoff") == 0.5)
    return long.select(group, "cutoff", "precision", "recall", "f1", "accuracy", is_best.alias("is_best"))


def best_cutoff(sweep: DataFrame) -> float:
    """The cut-off marked best in a single-model sweep."""
    row = sweep.filter("is_best").select("cutoff").first()
    return float(row[0]) if row else DEFAULT_CUTOFF


def tuned_metrics(scores: DataFrame, group: str = "model_id", threshold: str = "model_threshold",
                  label: str = "is_delayed") -> DataFrame:
    """Metrics per (model, its logged cut-off); late when p >= that cut-off."""
    rows = scored_rows(scores, label)
    agg = rows.groupBy(group, threshold).agg(F.count(F.lit(1)).alias("n"),
                                            *confusion_aggs(F.col("p") >= F.col(threshold), label))
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return agg.select(group, threshold, "n", *[v.alias(f"tuned_{k}") for k, v in m.items()])


def compare_models(scores: DataFrame, group: str = "model_id", threshold: str = "model_threshold",
                   label: str = "is_delayed") -> DataFrame:
    """Models side by side at the default and their own cut-off, ranked by F1.

    A model logged with several cut-offs uses the one logged most often,
    ties to the lower cut-off.
    """
    base = binary_metrics(scores, group=group, label=label)
    usage = scores.groupBy(group, threshold).agg(F.count(F.lit(1)).alias("_uses"))
    main = (usage.groupBy(group)
            .agg(F.min_by(F.col(threshold), F.struct(-F.col("_uses"), F.col(threshold))).alias(threshold)))
    tuned = tuned_metrics(scores, group, threshold, label).join(main, [group, threshold])
    j = base.join(tuned.select(group, "tuned_f1"), group, "left")
    place = F.row_number().over(Window.orderBy(F.desc("f1"), F.asc(group)))
    gap = F.max("f1").over(Window.partitionBy()) - F.col("f1")
    return j.select(group, place.alias("place"), "n", "f1", "accuracy", "precision", "recall",
                    "tuned_f1", gap.alias("f1_gap"))


def risk_band(p: Column, threshold: Column) -> Column:
    """'high' if p >= 1.1 t, 'moderate' if p >= 0.7 t, else 'lower'; NULL p gives NULL."""
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p >= threshold * F.lit(1.1), "high")
            .when(p >= threshold * F.lit(0.7), "moderate")
            .otherwise("lower"))


def expected_delay_minutes(p: Column) -> Column:
    """A rough minutes-late figure: NULL up to 2% probability, else 15 + 95 q^1.15 in [16, 240]."""
    q = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    raw = F.lit(15.0) + F.lit(95.0) * F.pow(q, F.lit(1.15))
    return F.when(p.isNotNull() & (q > 0.02), F.least(F.greatest(raw, F.lit(16.0)), F.lit(240.0)))


def recommendation_level(p: Column) -> Column:
    """Advice from fixed cut-offs: 'elevated' >= 0.55, 'moderate' >= 0.35, else 'lower'."""
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p >= 0.55, "elevated").when(p >= 0.35, "moderate").otherwise("lower"))


# Reference SQL (DuckDB dialect) over the ``prediction_log`` table.
_SCORED_LOG = "scored AS (SELECT * FROM prediction_log WHERE p IS NOT NULL AND is_delayed IS NOT NULL)"


def _metrics_sql(late: str) -> str:
    tp = f"count(*) FILTER (WHERE ({late}) AND is_delayed = 1)"
    fp = f"count(*) FILTER (WHERE ({late}) AND is_delayed = 0)"
    fn = f"count(*) FILTER (WHERE NOT ({late}) AND is_delayed = 1)"
    tn = f"count(*) FILTER (WHERE NOT ({late}) AND is_delayed = 0)"
    def div(a, b):
        return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"
    return (f"{div(f'{tp} + {tn}', 'count(*)')} AS accuracy, {div(tp, f'{tp} + {fp}')} AS precision, "
            f"{div(tp, f'{tp} + {fn}')} AS recall, {div(f'2 * {tp}', f'2 * {tp} + {fp} + {fn}')} AS f1")


BINARY_METRICS_SQL = f"""WITH {_SCORED_LOG}
SELECT model_id, count(*) AS n, {_metrics_sql('p > 0.5')}, avg(is_delayed) AS delay_rate
FROM scored GROUP BY model_id"""

TUNED_METRICS_SQL = f"""WITH {_SCORED_LOG}
SELECT model_id, model_threshold, count(*) AS n,
  {_metrics_sql('p >= model_threshold').replace(' AS accuracy', ' AS tuned_accuracy').replace(' AS precision', ' AS tuned_precision').replace(' AS recall', ' AS tuned_recall').replace(' AS f1', ' AS tuned_f1')}
FROM scored GROUP BY model_id, model_threshold"""

THRESHOLD_SWEEP_SQL = f"""WITH {_SCORED_LOG},
cuts AS (SELECT (20 + i) / 100 AS cutoff FROM range(51) t(i)),
m AS (
  SELECT model_id, cutoff, {_metrics_sql('p >= cutoff')}
  FROM scored CROSS JOIN cuts GROUP BY model_id, cutoff),
b AS (SELECT model_id, max(f1) AS best_f1 FROM m GROUP BY model_id),
first_best AS (SELECT m.model_id, min(cutoff) AS c FROM m JOIN b USING (model_id) WHERE m.f1 = b.best_f1 GROUP BY m.model_id)
SELECT m.model_id, m.cutoff, m.precision, m.recall, m.f1, m.accuracy,
  CASE WHEN b.best_f1 > 0 THEN m.cutoff = fb.c ELSE m.cutoff = 0.5 END AS is_best
FROM m JOIN b USING (model_id) JOIN first_best fb USING (model_id)"""

RISK_BAND_SQL = """SELECT log_id, CASE WHEN p IS NULL THEN NULL WHEN p >= model_threshold * 1.1 THEN 'high'
  WHEN p >= model_threshold * 0.7 THEN 'moderate' ELSE 'lower' END AS band FROM prediction_log"""

EXPECTED_DELAY_SQL = """SELECT log_id, CASE WHEN p IS NULL OR least(greatest(p, 0), 1) <= 0.02 THEN NULL
  ELSE least(greatest(15 + 95 * pow(least(greatest(p, 0), 1), 1.15), 16), 240) END AS minutes FROM prediction_log"""

RECOMMENDATION_LEVEL_SQL = """SELECT log_id, CASE WHEN p IS NULL THEN NULL WHEN p >= 0.55 THEN 'elevated'
  WHEN p >= 0.35 THEN 'moderate' ELSE 'lower' END AS advice FROM prediction_log"""

COMPARE_MODELS_SQL = f"""WITH {_SCORED_LOG},
base AS (SELECT model_id, count(*) AS n, {_metrics_sql('p > 0.5')} FROM scored GROUP BY model_id),
uses AS (SELECT model_id, model_threshold, count(*) AS k FROM prediction_log GROUP BY ALL),
main AS (SELECT model_id, arg_min(model_threshold, (-k, model_threshold)) AS t FROM uses GROUP BY model_id),
tuned AS (
  SELECT s.model_id, {_metrics_sql('p >= model_threshold').split(', ')[-1].replace(' AS f1', ' AS tuned_f1')}
  FROM scored s JOIN main m ON s.model_id = m.model_id AND s.model_threshold = m.t GROUP BY s.model_id)
SELECT b.model_id, row_number() OVER (ORDER BY f1 DESC, b.model_id) AS place, n, f1, accuracy, precision, recall,
  tuned_f1, max(f1) OVER () - f1 AS f1_gap
FROM base b LEFT JOIN tuned t USING (model_id)"""
