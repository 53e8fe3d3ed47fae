"""DuckDB reference queries for the jobs in :mod:`wardflow.plans.duplicates`."""

from wardflow.plans import shared_sql as sql
from wardflow.schema import FIELDS, ID_FIELDS

_DUPLICATE_COUNT_TEMPLATE = (
    "count(*) - count(DISTINCT @) - (count(@) < count(*))::INT AS repeated_rows"
)

DUPLICATE_KEYS = "SELECT encounter_id, count(*) AS row_count FROM encounters GROUP BY ALL HAVING row_count > 1"

DUPLICATE_ROW_COUNT = """
    SELECT (SELECT count(*) FROM encounters) AS row_count, count(*) AS distinct_rows,
        (SELECT count(*) FROM encounters) - count(*) AS repeated_rows
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM encounters)
"""

KEY_CARDINALITY = sql.union(
    f"""SELECT '@' AS column_name, count(*) AS row_count, count(DISTINCT @) AS distinct_count,
    count(*) - count(@) AS null_count, {_DUPLICATE_COUNT_TEMPLATE} FROM encounters""",
    ID_FIELDS,
)

APPROX_FREQUENT_KEYS = sql.union(
    """SELECT '@' AS column_name, @ AS key_value, count(*) AS count_estimate, any_value(total) AS total_rows
    FROM (SELECT @, count(*) OVER () AS total FROM encounters) WHERE @ IS NOT NULL
    GROUP BY @ HAVING 1000 * count_estimate >= total_rows""",
    ID_FIELDS,
)

_KEY_INTEGRITY_TEMPLATE = f"""
    SELECT '@' AS table_name, count(*) AS row_count, count(*) - count(encounter_id) AS null_keys,
        {sql.expand_template(_DUPLICATE_COUNT_TEMPLATE, ["encounter_id"])}, null_keys = 0 AND repeated_rows = 0 AS passed
    FROM @
"""

KEY_INTEGRITY = f"""
    WITH raw AS (SELECT * FROM encounters), staging AS {sql.STAGED},
        analytics AS {sql.deduplicate_by_encounter("staging")}, model_ready AS {sql.MODEL_READY}
    {sql.union(_KEY_INTEGRITY_TEMPLATE, ["raw", "staging", "analytics", "model_ready"])}
"""

DEDUP_KEEP_FIRST = f"SELECT * FROM {sql.DEDUPED_ENCOUNTERS}"

DEDUP_BY_KEY = f"""
    WITH counted AS (SELECT * EXCLUDE (row_id), count(*) OVER (PARTITION BY encounter_id) AS copies FROM encounters)
    SELECT * FROM {sql.deduplicate_by_encounter("counted", sql.expand_template("@ NULLS FIRST", FIELDS))}
"""

DUPLICATE_CONFLICTS = sql.union(
    """SELECT '@' AS column_name, count(*) FILTER (variants > 1) AS conflicting_ids,
        count(*) FILTER (earliest IS NULL AND known > 0) AS lost_values
    FROM (
        SELECT count(DISTINCT [@]) AS variants, first(@ ORDER BY row_id) AS earliest, count(@) AS known
        FROM encounters WHERE encounter_id IS NOT NULL GROUP BY encounter_id
    )""",
    FIELDS[1:],
)

CLEANING_RECONCILIATION = f"""
    SELECT in_analytics, in_basic, in_model_ready, count(*) AS row_count, sum({sql.LABEL})::BIGINT AS readmissions
    FROM (
        SELECT readmitted, row_id IN (SELECT row_id FROM {sql.deduplicate_by_encounter(sql.STAGED)}) AS in_analytics,
            {sql.HAS_USABLE_DIAGNOSES} AS in_basic,
            row_id IN (SELECT row_id FROM {sql.DEDUPED_ENCOUNTERS}) AS in_model_ready
        FROM encounters
    )
    GROUP BY ALL
"""
