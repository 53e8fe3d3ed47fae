"""DuckDB reference query for the job in :mod:`wardflow.plans.merging`."""

from wardflow.plans import shared_sql as sql
from wardflow.schema import FIELDS

MERGE_ENCOUNTER_FEED = f"""
    WITH records AS (
        SELECT *, bool_or(row_id NOT NULL) OVER (PARTITION BY encounter_id) AS in_extract
        FROM (SELECT * FROM encounters UNION ALL BY NAME SELECT * FROM encounter_feed)
        WHERE encounter_id IS NOT NULL
    ), latest AS (
        SELECT * REPLACE ({sql.NORMALIZED_TEXT_COLUMNS})
        FROM {sql.deduplicate_by_encounter("records", "sent_at DESC NULLS LAST, message_id DESC NULLS LAST, row_id")}
    )
    SELECT {sql.expand_template("@", FIELDS)}, {sql.LABEL} AS readmit_30d, message_id,
        CASE WHEN message_id IS NULL THEN 'kept' WHEN in_extract THEN 'updated' ELSE 'inserted' END AS action
    FROM latest
"""
