"""DuckDB reference queries for the jobs in :mod:`wardflow.plans.cleaning`."""

from wardflow.plans import shared_sql as sql
from wardflow.plans.loading_sql import COERCED_MEASURES
from wardflow.schema import (
    CODE_FIELDS,
    FIELDS,
    HOSPITAL_FIELDS,
    ID_FIELDS,
    LAB_RESULT_FIELDS,
    MEASURE_FIELDS,
    SPARSE_FIELDS,
    TEXT_FIELDS,
)

CLEANED_FOR_ANALYSIS = f"""(
    SELECT * EXCLUDE ({sql.expand_template("@", SPARSE_FIELDS)}) REPLACE (
        coalesce(race, 'Unknown') AS race,
        {sql.expand_template("coalesce(@, 'None') AS @", LAB_RESULT_FIELDS)},
        {sql.gender(sql.strip("gender"))} AS gender,
        CASE lower({sql.strip("readmitted")}) WHEN '<30' THEN 'True' WHEN '>30' THEN 'False' WHEN 'no' THEN 'False' END
            AS readmitted
    )
    FROM (SELECT * REPLACE ({sql.expand_template("CASE WHEN @ NOT IN ('', '?') THEN @ END AS @", TEXT_FIELDS)}) FROM encounters)
    WHERE {sql.HAS_DIAGNOSES}
)"""

CLEAN_FLAGGED = f"WITH cleaned AS {CLEANED_FOR_ANALYSIS} SELECT * FROM {sql.with_outlier_flags('cleaned', if_null='false')}"

CLEAN_BASIC = f"""
    SELECT * EXCLUDE ({sql.expand_template("outlier_@", MEASURE_FIELDS)}) REPLACE ({sql.AGE_MIDPOINT} AS age) FROM ({CLEAN_FLAGGED})
"""

CLEAN_MODEL_READY = f"SELECT * FROM {sql.MODEL_READY}"

MODEL_READY_FROM_FILES = f"""
    WITH records AS (
        SELECT * EXCLUDE (line_text, field_count) REPLACE (
            {sql.expand_template(sql.integer("@") + " AS @", [*ID_FIELDS, *CODE_FIELDS])},
            {COERCED_MEASURES},
            {sql.expand_template(sql.tidy(sql.nullify_missing("@")) + " AS @", TEXT_FIELDS)}
        )
        FROM {sql.LANDED_TEXT_RECORDS} WHERE field_count = 50
    )
    SELECT *, {sql.LABEL} AS readmit_30d FROM {sql.deduplicate_by_encounter("records", "batch_id, file_name, line_no")}
"""

_NORMALIZED_VALUE = f"nullif({sql.strip(sql.nullify_missing('@'))}, '')"

CLEAN_LOOKUP = f"""
    SELECT discharge_disposition_id, {sql.expand_template(_NORMALIZED_VALUE, ["description"])} AS description FROM discharge_codes
"""

CLEAN_HOSPITAL_QUALITY = f"""
    SELECT file_name, line_no, {sql.expand_template(_NORMALIZED_VALUE + " AS @", HOSPITAL_FIELDS)}
    FROM (
        SELECT *, {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(HOSPITAL_FIELDS, start=1))}
        FROM {sql.split("hospital_lines", "f")}
    )
    WHERE line_no <> 1 AND line_text <> ''
"""

CLEANING_RUN = f"""
    SELECT 'clean_flagged' AS job_name, count(*) AS rows_read,
        count(*) FILTER ({sql.HAS_USABLE_DIAGNOSES}) AS rows_written, 56 AS column_count
    FROM encounters
    UNION ALL SELECT 'clean_model_ready', count(*), (SELECT count(*) FROM {sql.DEDUPED_ENCOUNTERS}), 51 FROM encounters
    UNION ALL SELECT 'clean_lookup', count(*), count(*), 2 FROM discharge_codes
    UNION ALL SELECT 'clean_hospital_quality', count(*), count(*), 11 FROM ({CLEAN_HOSPITAL_QUALITY})
"""

_MISSING_COUNT_TEMPLATE = """
    SELECT '@' AS column_name, count(*) FILTER (coalesce(@::TEXT, '') IN ('', '?')) AS n, count(*) AS total
    FROM encounters
"""

DROP_SPARSE_COLUMNS = f"""
    SELECT column_name, n AS missing_count, n / nullif(total, 0) AS missing_fraction,
        5 * n > 2 * total AND column_name NOT IN {LAB_RESULT_FIELDS} AS dropped
    FROM ({sql.union(_MISSING_COUNT_TEMPLATE, FIELDS)})
"""
