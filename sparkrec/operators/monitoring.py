"""Training-run monitoring: metrics from logs, the promotion gate and tensor health rules.

Log lines, saved tensors and trials are tables; every rule is a predicate or a
window over one run's saves, so a run is never gathered into one place beyond
its own window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The metric patterns of the tuning and pipeline jobs: (metric name, regular expression).
LOG_PATTERNS = [
    ("accuracy", r"accuracy=(.*?);"),
    ("accuracy", r"accuracy:\s([0-1].[0-9]*)"),
    ("roc_auc", r"auc:\s([0-1].[0-9]*)"),
    ("pr_auc", r"auc_1:\s([0-1].[0-9]*)"),
]
# Held-out results as the trainers print them: (column, text before the number).
TEST_RESULTS = [("test_loss", "Test Loss "), ("test_accuracy", "Test Accuracy "),
                ("test_roc_auc", "Test ROC AUC "), ("test_pr_auc", "Test PR AUC ")]
NUMBER = r"([-+]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][-+]?[0-9]+)?)"
GATE_THRESHOLD = 0.9
# Loss rule settings: compare with the save num_steps earlier; flag drops under
# diff_percent and rises over increase_percent.
LOSS_NUM_STEPS = 1
LOSS_DIFF_PERCENT = 99.0
LOSS_INCREASE_PERCENT = 5.0
# Vanishing-gradient threshold on the mean absolute value.
VANISHING_THRESHOLD = 10.0


def log_metrics(run_logs: DataFrame, patterns=LOG_PATTERNS) -> DataFrame:
    """One row per pattern match: run_id, line_no, metric, occurrence, value, logged_at."""
    # most lines hold no metric; leave them out before copies are looked for
    relevant = F.lit(False)
    for _, pattern in patterns:
        relevant = relevant | F.col("line").rlike(pattern)
    lines = run_logs.where(relevant).dropDuplicates(["run_id", "line_no"])
    metrics = sorted({m for m, _ in patterns})
    per_metric = []
    for metric in metrics:
        pats = [p for m, p in patterns if m == metric]
        arrays = [F.expr(_match_sql(p)) for p in pats]
        per_metric.append(F.struct(F.lit(metric).alias("metric"),
                                   F.array_sort(F.concat(*arrays)).alias("hits")))
    exploded = lines.select("run_id", "line_no", "logged_at",
                            F.explode(F.array(*per_metric)).alias("m"))
    hits = exploded.select("run_id", "line_no", "logged_at", F.col("m.metric").alias("metric"),
                           F.posexplode("m.hits").alias("_i", "hit"))
    return hits.select(
        "run_id", "line_no", "metric", (F.col("_i") + 1).cast("int").alias("occurrence"),
        F.col("hit.text").try_cast("double").alias("value"), "logged_at",
    ).where(F.col("value").isNotNull())


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _match_sql(pattern: str) -> str:
    """SQL for the (pos, text) array of every match of ``pattern`` in ``line``."""
    p = _sql_string(pattern)
    return (
        "zip_with("
        f"  aggregate(regexp_extract_all(line, {p}, 0),"
        "    named_struct('start', 1, 'pos', cast(array() as array<int>)),"
        "    (acc, m) -> named_struct("
        "      'start', locate(m, line, acc.start) + greatest(length(m), 1),"
        "      'pos', array_append(acc.pos, locate(m, line, acc.start)))).pos,"
        f"  regexp_extract_all(line, {p}, 1),"
        "  (at, text) -> named_struct('pos', at, 'text', text))"
    )


def final_accuracy(metrics: DataFrame) -> DataFrame:
    """Per run, the accuracy reported last: highest line_no, then highest occurrence."""
    acc = metrics.where(F.col("metric") == "accuracy")
    return acc.groupBy("run_id").agg(
        F.max_by("value", F.struct("line_no", "occurrence")).alias("final_accuracy"))


def test_results(run_logs: DataFrame) -> DataFrame:
    """Per run, the test results printed last: highest line_no, then the last place in its text.

    Text that is no finite number after a measure's name does not count as printed.
    """
    lines = run_logs.where(F.col("line").contains("Test "))
    last = {}
    for name, text in TEST_RESULTS:
        numbers = F.transform(F.regexp_extract_all("line", F.lit(text + NUMBER), 1), lambda v: v.try_cast("double"))
        last[name] = F.try_element_at(F.filter(numbers, lambda v: F.abs(v) < float("inf")), F.lit(-1))
    return lines.select("run_id", "line_no", *[c.alias(name) for name, c in last.items()]).groupBy("run_id").agg(
        *[F.max_by(name, F.when(F.col(name).isNotNull(), F.col("line_no"))).alias(name) for name in last])


def experiment_report(trials: DataFrame, run_logs: DataFrame) -> DataFrame:
    """Every trial with its parameters, running time, last logged accuracy and printed test results."""
    once = trials.dropDuplicates(["trial_id"])
    found = final_accuracy(log_metrics(run_logs)).join(test_results(run_logs), "run_id", "full")
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 1e6
    return once.join(found, once["trial_id"] == found["run_id"], "left").select(
        "trial_id", "tuning_job", "task", "status", "learning_rate", "epochs", "batch_size",
        seconds.alias("elapsed_seconds"), "final_accuracy", *[name for name, _ in TEST_RESULTS])


def passes(x: Column, threshold: float = GATE_THRESHOLD) -> Column:
    """Strictly above the threshold; null and NaN fail."""
    return F.coalesce((x > threshold) & ~F.isnan(x), F.lit(False))


def promotion_gate(trials: DataFrame, metrics: DataFrame,
                   threshold: float = GATE_THRESHOLD) -> DataFrame:
    runs = trials.dropDuplicates(["trial_id"]).select(F.col("trial_id").alias("run_id"), "task")
    out = runs.join(final_accuracy(metrics), "run_id", "left")
    return out.select("run_id", "task", "final_accuracy",
                      passes(F.col("final_accuracy"), threshold).alias("passed"))


def _gt(a: Column, b: float) -> Column:
    """IEEE comparison: false when ``a`` is NaN or null."""
    return F.coalesce((a > b) & ~F.isnan(a), F.lit(False))


def _lt(a: Column, b: float) -> Column:
    return F.coalesce((a < b) & ~F.isnan(a), F.lit(False))


def loss_rule(tensors: DataFrame, num_steps: int = LOSS_NUM_STEPS,
              diff_percent: float = LOSS_DIFF_PERCENT,
              increase_percent: float = LOSS_INCREASE_PERCENT) -> DataFrame:
    """Each saved loss against the one ``num_steps`` saves earlier in the same run."""
    losses = (tensors.where((F.col("collection") == "losses") & F.col("values").isNotNull())
              .dropDuplicates(["run_id", "step"])
              .select("run_id", "step", F.get("values", 0).alias("loss")))
    w = Window.partitionBy("run_id").orderBy("step")
    prev = losses.withColumn("prev_loss", F.lag("loss", num_steps).over(w)).where(
        F.col("prev_loss").isNotNull())
    drop = F.try_divide(F.col("prev_loss") - F.col("loss"), F.col("prev_loss")) * 100
    rise = F.try_divide(F.col("loss") - F.col("prev_loss"), F.col("prev_loss")) * 100
    return prev.select("run_id", "step", "loss", "prev_loss", drop.alias("drop_pct"),
                       _lt(drop, diff_percent).alias("not_decreasing"),
                       _gt(rise, increase_percent).alias("increased"))


def gradient_rule(tensors: DataFrame, low: float = VANISHING_THRESHOLD) -> DataFrame:
    """Per (run, step, tensor): exploding (NaN or infinite value) and vanishing (small mean |x|)."""
    grads = (tensors.where((F.col("collection") == "gradients") & F.col("values").isNotNull())
             .dropDuplicates(["run_id", "step", "name"]))
    def finite(x): return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    fin = F.filter("values", finite)
    mean_abs = F.when(F.size(fin) > 0, F.aggregate(fin, F.lit(0.0), lambda s, x: s + F.abs(x))
                      / F.size(fin))
    exploding = F.exists("values", lambda x: x.isNotNull() & (F.isnan(x) | (F.abs(x) == float("inf"))))
    return grads.select("run_id", "step", "name", exploding.alias("exploding"),
                        mean_abs.alias("mean_abs"), _lt(mean_abs, low).alias("vanishing"))


def monitoring_summary(trials: DataFrame, metrics: DataFrame, tensors: DataFrame) -> DataFrame:
    """One health row per run: status, final accuracy, gate and rule counts."""
    runs = trials.dropDuplicates(["trial_id"]).select(F.col("trial_id").alias("run_id"), "status")
    gate = runs.join(final_accuracy(metrics), "run_id", "left")
    g = gradient_rule(tensors).groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("exploding"), F.col("step"))).alias("exploding_steps"),
        F.count_distinct(F.when(F.col("vanishing"), F.col("step"))).alias("vanishing_steps"))
    loss = loss_rule(tensors).groupBy("run_id").agg(
        F.count(F.when(F.col("increased"), 1)).alias("increase_steps"))
    has = tensors.select("run_id").distinct().withColumn("has_tensors", F.lit(True))
    out = gate.join(has, "run_id", "left").join(g, "run_id", "left").join(loss, "run_id", "left")
    return out.select(
        "run_id", "status", "final_accuracy",
        passes(F.col("final_accuracy")).alias("passed"),
        F.coalesce("has_tensors", F.lit(False)).alias("has_tensors"),
        F.coalesce("exploding_steps", F.lit(0)).cast("long").alias("exploding_steps"),
        F.coalesce("vanishing_steps", F.lit(0)).cast("long").alias("vanishing_steps"),
        F.coalesce("increase_steps", F.lit(0)).cast("long").alias("increase_steps"),
    )


def clean_trials(trials: DataFrame) -> DataFrame:
    """Distinct trials with a usable objective (not null, not NaN)."""
    return trials.dropDuplicates(["trial_id"]).where(
        F.col("objective").isNotNull() & ~F.isnan("objective"))


def leaderboard(trials: DataFrame, k: int = 5) -> DataFrame:
    """Per tuning job, the ``k`` trials with the highest objective, ties by smaller trial id."""
    w = Window.partitionBy("tuning_job").orderBy(F.col("objective").desc(), F.col("trial_id"))
    ranked = clean_trials(trials).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("tuning_job", F.col("rank").cast("int"), "trial_id", "trial_name",
                         "objective", "learning_rate", "epochs", "batch_size")


def best_trial(trials: DataFrame) -> DataFrame:
    """Per tuning job, the single best trial (maximised objective, ties by smaller id)."""
    return leaderboard(trials, 1).drop("rank")
