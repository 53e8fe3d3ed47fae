"""DuckDB SQL for the expected output of :mod:`wardflow.streaming.ingest` after all input has been processed."""

from wardflow.plans import shared_sql as sql
from wardflow.schema import FIELDS, MEASURE_FIELDS

STREAM_LANDING_INGEST = (
    f"SELECT {sql.TYPED_RECORD_COLUMNS} FROM {sql.VALIDATED_LINES} WHERE reason IS NULL"
)

STREAM_STAGING_CLEAN = (
    f"SELECT * EXCLUDE (sent_at) FROM {sql.staged(sql.DEDUPED_MESSAGES)}"
)

STREAM_DEDUPLICATE_ENCOUNTERS = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY encounter_id) AS deliveries FROM encounter_feed)
    SELECT {sql.expand_template("@", FIELDS)}, message_id, deliveries FROM {sql.deduplicate_by_encounter("counted", "message_id")}
"""

STREAM_OUTLIER_FLAGS = f"""
    SELECT message_id, encounter_id, {sql.expand_template("outlier_@", MEASURE_FIELDS)}, flagged_outlier
    FROM {sql.with_outlier_flags(sql.DEDUPED_MESSAGES, learned_from=sql.STAGED)}
"""
