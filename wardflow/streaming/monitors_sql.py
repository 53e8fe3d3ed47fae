"""DuckDB SQL for the expected output of :mod:`wardflow.streaming.monitors` after all input has been processed."""

from wardflow.plans import shared_sql as sql
from wardflow.schema import MEASURE_FIELDS, TEXT_FIELDS

STREAM_DAILY_QUALITY = f"""
    SELECT sent_at::DATE AS sent_day, count(*) AS messages, count(*) FILTER (encounter_id IS NULL) AS null_ids,
        count(*) FILTER (NOT ({sql.HAS_USABLE_DIAGNOSES})) AS missing_diagnoses,
        count(*) FILTER ({sql.expand_template("@ < 0", MEASURE_FIELDS, " OR ")}) AS negative_measures,
        sum({sql.expand_template("(@ IS NOT DISTINCT FROM '?')::INT", TEXT_FIELDS, " + ")})::BIGINT AS sentinel_cells
    FROM {sql.DEDUPED_MESSAGES} GROUP BY sent_day
"""

STREAM_DAILY_METRICS = f"""
    SELECT *, {sql.METRICS}
    FROM (SELECT model_name, scored_at::DATE AS scored_day, {sql.CONFUSION_AT_DEFAULT_THRESHOLD} FROM {sql.EVALUABLE_SCORES} GROUP BY 1, 2)
"""
