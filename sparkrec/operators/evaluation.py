"""Metrics over saved predictions: binary and multiclass quality, ROC and PR curves.

Scores are never sorted globally. Curves use a fixed threshold grid: each row
is mapped to the last threshold below its score, counts are aggregated per
(run, bin) (at most 200 rows per run), and cumulative sums run over that small
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-7
N_THRESHOLDS = 200


def thresholds(n: int = N_THRESHOLDS) -> list[float]:
    """t_0 = -1e-7, t_i = i / (n - 1) for 0 < i < n - 1, t_(n-1) = 1 + 1e-7."""
    return [-EPS] + [i / (n - 1) for i in range(1, n - 1)] + [1.0 + EPS]


def unique_predictions(predictions: DataFrame) -> DataFrame:
    """Each (run_id, example_id) once; rows equal in that key are copies."""
    return predictions.dropDuplicates(["run_id", "example_id"])


def binary_rows(predictions: DataFrame) -> DataFrame:
    """Ranker predictions (one probability) with label 0/1 and a non-NaN score ``p``."""
    p = F.get("probs", 0)
    return (unique_predictions(predictions).where(F.size("probs") == 1)
            .select("run_id", "example_id", "label", p.alias("p"))
            .where(F.col("label").isin(0, 1) & F.col("p").isNotNull() & ~F.isnan("p")))


def clip(p: Column, eps: float = EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_term(p: Column, y: Column) -> Column:
    q = clip(p)
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def binary_metrics(rows: DataFrame, group: list[str]) -> DataFrame:
    """``n_rows``, mean ``log_loss`` and ``accuracy`` (p > 0.5 versus y = 1) per group."""
    y = F.col("label").cast("double")
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(log_loss_term(F.col("p"), y)).alias("log_loss"),
        F.avg(((F.col("p") > 0.5) == (F.col("label") == 1)).cast("double")).alias("accuracy"),
    )


def curve_table(rows: DataFrame, group: list[str], n: int = N_THRESHOLDS) -> DataFrame:
    """Per group and threshold index i: TP and FP (rows with p > t_i), P and N."""
    ts = F.array(*[F.lit(t) for t in thresholds(n)])
    binned = rows.withColumn("_j", F.size(F.filter(ts, lambda t: t < F.col("p"))) - 1)
    counts = binned.groupBy(*group, "_j").agg(
        F.sum(F.col("label")).alias("_pos"),
        F.sum(1 - F.col("label")).alias("_neg"))
    totals = counts.groupBy(*group).agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    grid = totals.select(*group, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    joined = grid.join(counts.withColumnRenamed("_j", "i"), [*group, "i"], "left").fillna(
        0, ["_pos", "_neg"])
    above = Window.partitionBy(*group).orderBy(F.col("i").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    return joined.select(*group, "i", "P", "N",
                         F.sum("_pos").over(above).alias("TP"),
                         F.sum("_neg").over(above).alias("FP"))


def _trapezoid(table: DataFrame, group: list[str], x: Column, y: Column, name: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy("i")
    pts = table.select(*group, "i", "P", "N", x.alias("_x"), y.alias("_y"))
    seg = pts.select(*group, "P", "N", "i",
                     ((F.col("_x") - F.lead("_x").over(w))
                      * (F.col("_y") + F.lead("_y").over(w)) / 2).alias("_a"))
    return seg.groupBy(*group).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                                   F.sum("_a").alias(name))


def roc_auc(rows: DataFrame, group: list[str], n: int = N_THRESHOLDS) -> DataFrame:
    """Area under ROC on the threshold grid; null without a positive or a negative."""
    t = curve_table(rows, group, n)
    tpr = F.try_divide(F.col("TP"), F.col("P"))
    fpr = F.try_divide(F.col("FP"), F.col("N"))
    out = _trapezoid(t, group, fpr, tpr, "roc_auc")
    return out.withColumn("roc_auc", F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                            F.col("roc_auc")))


def pr_auc(rows: DataFrame, group: list[str], n: int = N_THRESHOLDS) -> DataFrame:
    """Area under precision-recall on the grid (precision 1 with no predicted positive)."""
    t = curve_table(rows, group, n)
    recall = F.try_divide(F.col("TP"), F.col("P"))
    precision = F.when(F.col("TP") + F.col("FP") == 0, F.lit(1.0)).otherwise(
        F.col("TP") / (F.col("TP") + F.col("FP")))
    out = _trapezoid(t, group, recall, precision, "pr_auc")
    return out.withColumn("pr_auc", F.when(F.col("positives") > 0, F.col("pr_auc")))


def argmax(probs: Column) -> Column:
    """Zero-based index of the largest value, lowest index on ties."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def multiclass_rows(predictions: DataFrame, classes: int = 10) -> DataFrame:
    """Digit predictions with a label in range and no NaN or null probability."""
    return (unique_predictions(predictions).where(F.size("probs") == classes)
            .where(F.col("label").between(0, classes - 1))
            .where(F.forall("probs", lambda x: x.isNotNull() & ~F.isnan(x))))


def multiclass_metrics(rows: DataFrame, group: list[str], classes: int = 10) -> DataFrame:
    """``n_rows``, ``accuracy`` (argmax), ``cross_entropy`` and ``mse`` against one-hot labels."""
    p_label = F.get("probs", F.col("label"))
    sq = F.aggregate(
        F.transform("probs", lambda p, k: (p - F.when(k == F.col("label"), 1.0).otherwise(0.0))
                    * (p - F.when(k == F.col("label"), 1.0).otherwise(0.0))),
        F.lit(0.0), lambda s, v: s + v)
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((argmax(F.col("probs")) == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_label, F.lit(EPS)))).alias("cross_entropy"),
        (F.avg(sq) / classes).alias("mse"),
    )


def verdict(label: Column) -> Column:
    return F.when(label == 1, "Good Rating").when(label == 0, "Bad Rating")


def prediction_report(predictions: DataFrame, n: int = 12) -> DataFrame:
    """Per ranker run, the ``n`` smallest example ids with score, label and readable verdicts.

    The per-run limit is a window rank filter, which Spark applies inside each
    map task before the shuffle.
    """
    rows = (unique_predictions(predictions).where(F.size("probs") == 1)
            .select("run_id", "example_id", "label", F.get("probs", 0).alias("score")))
    w = Window.partitionBy("run_id").orderBy("example_id")
    top = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    predicted = F.when(F.col("score").isNull() | F.isnan("score"), F.lit(None)).otherwise(
        F.concat(F.format_string("%.2f", F.col("score") * 100), F.lit("%")))
    return top.select("run_id", "example_id", "score", "label", predicted.alias("predicted"),
                      verdict(F.col("label")).alias("verdict"))
