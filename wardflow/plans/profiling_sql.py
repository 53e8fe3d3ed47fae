"""DuckDB reference queries for the jobs in :mod:`wardflow.plans.profiling`."""

from wardflow.plans import shared_sql as sql
from wardflow.plans.cleaning_sql import CLEAN_FLAGGED
from wardflow.schema import (
    FIELDS,
    INPUT_SCHEMAS,
    INTEGER_FIELDS,
    LAB_RESULT_FIELDS,
    MEASURE_FIELDS,
    TEXT_FIELDS,
)

SUMMARY_AGGREGATES = """
    avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
"""
_NUMERIC_STATS_TEMPLATE = f"""
    SELECT '@' AS column_name, count(v) AS non_null_count, {SUMMARY_AGGREGATES} FROM (SELECT @::DOUBLE AS v FROM t)
"""
_TEXT_STATS_TEMPLATE = """
    SELECT '@' AS column_name, coalesce(sum(n), 0)::BIGINT AS non_null_count, count(*) AS distinct_count,
        first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT @ AS v, count(*) AS n FROM t WHERE @ IS NOT NULL GROUP BY v)
"""


def _top_columns_query(field_template: str, metric: str) -> str:
    return f"""
        SELECT *, row_number() OVER (ORDER BY {metric} DESC, column_name)::INT AS rank_no
        FROM ({sql.union("SELECT '@' AS column_name, " + field_template, FIELDS)})
        QUALIFY rank_no <= 30
    """


PREVIEW_ENCOUNTERS = "SELECT * FROM encounters ORDER BY row_id LIMIT 5"

_FIELD_PROFILE_TEMPLATE = f"""
    SELECT '@' AS column_name, list_position({list(FIELDS)}, '@') AS ordinal,
        if(typeof(min(@)) = 'BIGINT', 'bigint', 'string') AS data_type, count(@) AS non_null_count
    FROM encounters
"""

SCHEMA_PROFILE = f"""
    SELECT *, count(*) OVER (PARTITION BY data_type)::INT AS columns_of_type FROM ({sql.union(_FIELD_PROFILE_TEMPLATE, FIELDS)})
"""

DESCRIBE_ALL = f"""
    WITH t AS (SELECT * FROM encounters)
    SELECT * FROM ({sql.union(_TEXT_STATS_TEMPLATE, TEXT_FIELDS)})
    UNION ALL BY NAME SELECT * FROM ({sql.union(_NUMERIC_STATS_TEMPLATE, INTEGER_FIELDS)})
"""

DESCRIBE_NUMERIC = f"WITH t AS {sql.DEDUPED_ENCOUNTERS} {sql.union(_NUMERIC_STATS_TEMPLATE, MEASURE_FIELDS)}"

SENTINEL_COUNTS = _top_columns_query(
    "count(*) FILTER (@::TEXT = '?') AS sentinel_count FROM encounters",
    "sentinel_count",
)

NULL_COUNTS = _top_columns_query(
    "count(*) FILTER (@ IS NULL) AS null_count FROM encounters", "null_count"
)

MISSING_RATES = f"WITH t AS {sql.MODEL_READY}" + _top_columns_query(
    """count(*) FILTER (@ IS NULL) AS missing_count, avg((@ IS NULL)::INT) AS missing_fraction,
    100 * missing_fraction AS missing_percent FROM t""",
    "missing_count",
)

NEGATIVE_COUNTS = f"WITH t AS {sql.DEDUPED_ENCOUNTERS}" + sql.union(
    "SELECT '@' AS column_name, count(*) AS negative_count FROM t WHERE @ < 0 HAVING count(*) > 0",
    MEASURE_FIELDS,
)

VALUE_COUNTS = sql.union(
    """SELECT '@' AS column_name, @ AS value, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, @ NULLS FIRST)::INT AS rank_no FROM encounters GROUP BY @""",
    TEXT_FIELDS,
)

STAGING_VALUE_COUNTS = f"WITH t AS {sql.STAGED}" + sql.union(
    """SELECT '@' AS column_name, @ AS category, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, @)::INT AS rank_no FROM t GROUP BY @""",
    ["race", "gender", *LAB_RESULT_FIELDS],
)

IQR_BOUNDS = f"""
    WITH t AS {sql.STAGED}
    SELECT column_name, non_null_count, q1, q3, q3 - q1 AS iqr,
        q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM ({sql.union(_NUMERIC_STATS_TEMPLATE, MEASURE_FIELDS)})
"""

OUTLIER_SUMMARY = f"""
    WITH t AS {sql.STAGED}
    SELECT count(*) FILTER (flagged_outlier) AS rows_flagged, count(*) AS total_rows FROM {sql.with_outlier_flags("t")}
"""

OUTLIER_COUNTS = f"WITH t AS ({CLEAN_FLAGGED})" + sql.union(
    "SELECT '@' AS column_name, count(*) FILTER (outlier_@) AS outlier_count, count(*) AS total_rows FROM t",
    MEASURE_FIELDS,
)


def _column_profile_query(table: str, column: str, ordinal: int, data_type: str) -> str:
    kind = {"string": "text", "timestamp_ntz": "other"}.get(data_type, "number")
    value_expr = f"if(isnan({column}), NULL, {column})" if kind == "number" else column
    text_expr = column if kind == "text" else "NULL::VARCHAR"
    numeric_expr = (
        f"if(isfinite({column}), {column}::DOUBLE, NULL)"
        if kind == "number"
        else "NULL::DOUBLE"
    )
    return f"""(
        SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal, '{kind}' AS kind,
            count(*) AS row_count, count(*) - count(x) AS null_count, count(DISTINCT x) AS distinct_count,
            if(kind = 'text', count(*) FILTER (t = '?'), NULL) AS sentinel_count,
            first(t ORDER BY n DESC, t) AS top_value, nullif(max(n), 0) AS top_count,
            if(kind = 'number', count(*) FILTER (v < 0), NULL) AS negative_count,
            {SUMMARY_AGGREGATES.replace("stddev_samp(v)", "stddev_samp(v - low)")}
        FROM (
            SELECT {value_expr} AS x, {text_expr} AS t, {numeric_expr} AS v, count(t) OVER (PARTITION BY t) AS n, min(v) OVER () AS low
            FROM {table}
        )
    )"""


PROFILE_ANY_TABLE = " UNION ALL ".join(
    _column_profile_query(table, field.name, ordinal, field.dataType.simpleString())
    for table in ("encounter_feed", "risk_scores", "discharge_codes")
    for ordinal, field in enumerate(INPUT_SCHEMAS[table], start=1)
)
