"""DuckDB reference queries for the jobs in :mod:`wardflow.plans.evaluation`."""

from wardflow.plans import shared_sql as sql
from wardflow.plans.profiling_sql import SUMMARY_AGGREGATES


def _metrics_query(scores_table: str, group_by: str) -> str:
    """Build a subquery for confusion counts, metrics and AUC per group. AUC uses the mid-ranks of the positives."""
    return f"""(
        SELECT *, {sql.METRICS}, (mean_rank - (fn + tp + 1) / 2) / nullif(tn + fp, 0) AS auc
        FROM (
            SELECT {group_by}, {sql.CONFUSION_AT_DEFAULT_THRESHOLD}, avg(mid_rank) FILTER (label = 1) AS mean_rank
            FROM (
                SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
                FROM {scores_table} WINDOW w AS (PARTITION BY {group_by} ORDER BY score)
            )
            GROUP BY {group_by}
        )
    )"""


_MODEL_METRICS = _metrics_query(sql.EVALUABLE_SCORES, "model_name")
_METRIC_COLUMNS = 'tn, fp, fn, tp, accuracy, "precision", recall, f1'
_METRICS_BY_THRESHOLD = f"""(
    SELECT *, {sql.METRICS} FROM (
        SELECT model_name, i::INT AS threshold_percent, {sql.expand_template(sql.CONFUSION_TEMPLATE, ["i / 100"])}
        FROM (SELECT *, unnest(range(20, 81)) AS i FROM {sql.EVALUABLE_SCORES}) GROUP BY model_name, i
    )
)"""

APPLY_THRESHOLD = """
    SELECT encounter_id, model_name, label, score, (score >= 0.5)::INT AS prediction
    FROM risk_scores WHERE NOT isnan(score)
"""

BINARY_METRICS = f"SELECT model_name, {_METRIC_COLUMNS} FROM {_MODEL_METRICS}"

ROC_AUC = f"SELECT model_name, fn + tp AS positives, tn + fp AS negatives, auc FROM {_MODEL_METRICS}"

COMPARE_MODELS = f"SELECT model_name, 0.5::DOUBLE AS threshold, {_METRIC_COLUMNS}, auc, f1 - 0.0373 AS lift FROM {_MODEL_METRICS}"

CLASSIFICATION_REPORT = f"""
    WITH models AS {_MODEL_METRICS}, classes AS (
        SELECT model_name, entry, coalesce(correct / nullif(predicted, 0), 0) AS p,
            coalesce(correct / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, n
        FROM (
            SELECT model_name, 'No Readmit' AS entry, tn AS correct, tn + fn AS predicted, tn + fp AS n FROM models
            UNION ALL SELECT model_name, 'Readmit', tp, tp + fp, tp + fn FROM models
        )
    )
    SELECT model_name, entry, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
    UNION ALL SELECT model_name, 'accuracy', NULL, NULL, accuracy, tn + fp + fn + tp FROM models
    UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
    FROM classes GROUP BY model_name
"""

THRESHOLD_SWEEP = f"SELECT model_name, threshold_percent, tn, fp, fn, tp, accuracy, f1 FROM {_METRICS_BY_THRESHOLD}"

FINAL_REPORT = f"""
    WITH sweep AS {_METRICS_BY_THRESHOLD}, choices AS (
        SELECT model_name,
            first(threshold_percent ORDER BY f1 DESC, threshold_percent) FILTER (accuracy > 0.7 AND f1 > 0) AS best
        FROM sweep GROUP BY model_name
    )
    SELECT model_name, threshold_percent / 100 AS threshold, best IS NOT NULL AS feasible, {_METRIC_COLUMNS}, auc
    FROM sweep JOIN choices USING (model_name) JOIN ({ROC_AUC}) USING (model_name)
    WHERE threshold_percent = coalesce(best, 50)
"""

DESCRIBE_SCORES = f"""
    SELECT model_name, label, count(*) AS row_count, {SUMMARY_AGGREGATES}
    FROM (SELECT *, score AS v FROM {sql.EVALUABLE_SCORES} WHERE isfinite(score)) GROUP BY model_name, label
"""

SCORE_CALIBRATION = f"""
    SELECT model_name, len(list_filter(range(1, 10), lambda edge: score * 10 >= edge))::INT AS band,
        count(*) AS row_count, avg(score) AS mean_score, avg(label) AS observed_rate
    FROM {sql.EVALUABLE_SCORES} GROUP BY 1, 2
"""

_SCORES_WITH_DEMOGRAPHICS = f"""(
    SELECT model_name, label, score, {sql.category("race", "Unknown")} AS race,
        {sql.gender("trim(gender, ' ')")} AS gender
    FROM {sql.EVALUABLE_SCORES} LEFT JOIN {sql.DEDUPED_ENCOUNTERS} USING (encounter_id)
)"""

METRICS_BY_SUBGROUP = f"""
    SELECT model_name, race, gender, tn, fp, fn, tp, "precision", recall, auc
    FROM {_metrics_query(_SCORES_WITH_DEMOGRAPHICS, "model_name, race, gender")}
"""

_DELONG_PLACEMENT = """
    avg(CASE WHEN x.@ = y.@ THEN 0.5 WHEN (x.@ > y.@) = (x.label = 1) THEN 1 WHEN y.@ NOT NULL THEN 0 END::DOUBLE) AS @
"""

PAIRED_AUC_TEST = f"""
    WITH latest AS (
        SELECT * FROM {sql.EVALUABLE_SCORES} WHERE encounter_id IS NOT NULL
        WINDOW newest AS (PARTITION BY model_name, encounter_id ORDER BY scored_at DESC, score DESC, label DESC)
        QUALIFY row_number() OVER newest = 1
    ), shared AS (
        SELECT a.model_name AS model_a, b.model_name AS model_b, encounter_id, label, a.score AS a, b.score AS b
        FROM latest a JOIN latest b USING (encounter_id, label) WHERE a.model_name < b.model_name
    ), placed AS (
        SELECT x.model_a, x.model_b, x.encounter_id, x.label, {sql.expand_template(_DELONG_PLACEMENT, "ab")}
        FROM shared x LEFT JOIN shared y ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.label = 1 - y.label
        GROUP BY 1, 2, 3, 4
    )
    SELECT model_a, model_b, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
        sqrt(var_samp(a - b) FILTER (label = 1) / positives + var_samp(a - b) FILTER (label = 0) / negatives) std_error,
        auc_a - auc_b - 1.96 * std_error AS ci_low, auc_a - auc_b + 1.96 * std_error AS ci_high
    FROM placed GROUP BY 1, 2
"""
