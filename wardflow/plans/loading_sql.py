"""DuckDB reference queries for the jobs in :mod:`wardflow.plans.loading`."""

from wardflow.plans import shared_sql as sql
from wardflow.schema import MEASURE_FIELDS

LOAD_MANIFEST = """
    SELECT batch_id, file_name, count(*) AS line_count, count(*) FILTER (line_no <> 1) AS data_lines,
        sum(strlen(line_text) + 1)::BIGINT AS byte_count
    FROM landing_lines GROUP BY ALL
"""

LOAD_REJECTS = f"""
    SELECT batch_id, file_name, line_no, reason, field_count, column_name, line_text
    FROM {sql.VALIDATED_LINES} WHERE reason IS NOT NULL
"""

STRICT_LOAD = f"""
    SELECT {sql.TYPED_RECORD_COLUMNS} FROM {sql.VALIDATED_LINES} QUALIFY count(reason) OVER (PARTITION BY batch_id) = 0
"""

COERCED_MEASURES = sql.expand_template(
    sql.decimal("trim(@, ' ')") + " AS @", MEASURE_FIELDS
)

COERCE_NUMERIC = f"""
    SELECT batch_id, file_name, line_no, {COERCED_MEASURES} FROM {sql.LANDED_TEXT_RECORDS} WHERE field_count = 50
"""

CSV_SCHEMA_INFERENCE = f"""
    WITH cells AS (
        SELECT file_name, line_no, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS ordinal
        FROM {sql.split("hospital_lines", "f")}
    ), known AS (
        SELECT file_name, ordinal, trim(field, ' ') AS v
        FROM cells WHERE line_no <> 1 AND {sql.nullify_missing("field")} IS NOT NULL
    )
    SELECT file_name, ordinal, field AS header_text,
        regexp_replace(replace(lower({sql.strip("field")}), ' ', '_'), '[^a-z0-9_]', '', 'g') AS column_name,
        CASE
            WHEN count(v) = 0 THEN 'string'
            WHEN count({sql.integer("v")}) = count(v) THEN 'bigint'
            WHEN bool_and({sql.is_decimal("v")}) THEN 'double'
            ELSE 'string'
        END AS inferred_type,
        count(v) AS non_null_count
    FROM (SELECT * FROM cells WHERE line_no = 1) LEFT JOIN known USING (file_name, ordinal)
    GROUP BY file_name, ordinal, field
"""
