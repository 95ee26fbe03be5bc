"""Log-metric extraction and the promotion gate against a plain-Python brute force."""

import re

from sparkrec.operators import monitoring as M

# Made-up training log lines, including metric-like noise and repeated lines.
LINES = [
    (1, 1, "epoch:0\t step:0\t loss_mse:0.02\t loss_ce:0.5\t"),
    (1, 2, "accuracy=0.85;"),
    (1, 3, "accuracy=0.91; later accuracy=0.93;"),
    (1, 3, "accuracy=0.91; later accuracy=0.93;"),
    (2, 1, "loss: 0.5 - accuracy: 0.88 - auc: 0.71 - auc_1: 0.66"),
    (2, 2, "Test Loss 0.4, Test Accuracy 0.9, Test ROC AUC 0.7, Test PR AUC 0.6"),
    (2, 3, "accuracy=nonsense; accuracy: 0.90"),
    (3, 1, "Traceback (most recent call last):"),
    (4, 1, "accuracy=0.95;"),
]


def brute_force(lines):
    out = []
    for run, no, text in {(r, n): (r, n, t) for r, n, t in lines}.values():
        hits = {}
        for metric, pattern in M.LOG_PATTERNS:
            for m in re.finditer(pattern, text):
                hits.setdefault(metric, []).append((m.start(), m.group(1)))
        for metric, found in hits.items():
            for k, (_, value) in enumerate(sorted(found), 1):
                try:
                    out.append((run, no, metric, k, float(value)))
                except ValueError:
                    pass
    return sorted(out)


def test_log_metrics_match_brute_force(spark):
    df = spark.createDataFrame([(r, n, t) for r, n, t in LINES],
                               "run_id long, line_no long, line string").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' AS logged_at")
    got = sorted((r.run_id, r.line_no, r.metric, r.occurrence, r.value)
                 for r in M.log_metrics(df).collect())
    assert got == brute_force(LINES)


def test_promotion_gate_is_strict(spark):
    logs = spark.createDataFrame([(r, n, t) for r, n, t in LINES],
                                 "run_id long, line_no long, line string").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' AS logged_at")
    trials = spark.createDataFrame(
        [(1, "digits"), (2, "ranker"), (3, "digits"), (4, "digits"), (5, "ranker")],
        "trial_id long, task string")
    got = {r.run_id: (r.final_accuracy, r.passed)
           for r in M.promotion_gate(trials, M.log_metrics(logs)).collect()}
    assert got[1] == (0.93, True)
    assert got[2] == (0.90, False)
    assert got[3] == (None, False)
    assert got[4] == (0.95, True)
    assert got[5] == (None, False)
