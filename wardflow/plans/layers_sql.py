"""DuckDB reference queries for the jobs in :mod:`wardflow.plans.layers`."""

from wardflow.plans import shared_sql as sql
from wardflow.plans.loading_sql import STRICT_LOAD
from wardflow.schema import DIAGNOSIS_FIELDS, LAB_RESULT_FIELDS, SPARSE_FIELDS

STAGING_CLEAN = f"SELECT * FROM {sql.STAGED}"

STAGING_FIRST_VERSION = f"""
    SELECT * EXCLUDE ({sql.expand_template("@", SPARSE_FIELDS)}, citoglipton, metformin_rosiglitazone) REPLACE (
        {sql.expand_template("trim(@, ' ') AS @", ["age", *DIAGNOSIS_FIELDS])},
        {sql.expand_template(sql.category("@", "None", "''") + " AS @", LAB_RESULT_FIELDS)},
        {sql.category("race", "Unknown", "''")} AS race,
        {sql.gender("trim(gender, ' ')")} AS gender
    ), coalesce(readmitted = '<30', false)::INT AS readmit_30d
    FROM (SELECT * FROM encounters WHERE {sql.HAS_DIAGNOSES})
"""

ANALYTICS_FINAL = f"WITH staged AS {sql.STAGED} SELECT * FROM {sql.deduplicate_by_encounter(sql.with_outlier_flags('staged'))}"

WAREHOUSE_REBUILD = f"""
    WITH loaded AS ({STRICT_LOAD}), staged AS {sql.staged("loaded")}
    SELECT * FROM {sql.deduplicate_by_encounter(sql.with_outlier_flags("staged"), "batch_id, file_name, line_no")}
"""

LAYER_AUDIT = f"""
    WITH staged AS {sql.STAGED}
    SELECT 'raw' AS table_name, 'raw' AS layer, 50 AS column_count, count(*) AS row_count FROM encounters
    UNION ALL SELECT 'staging_clean', 'staging', 47, count(*) FROM staged
    UNION ALL SELECT 'staging_outliers', 'staging', 56, count(*) FROM staged
    UNION ALL SELECT 'analytics_final', 'analytics', 56, count(*) FROM {sql.deduplicate_by_encounter("staged")}
"""
