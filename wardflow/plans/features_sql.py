"""DuckDB reference queries for the jobs in :mod:`wardflow.plans.features`."""

from collections.abc import Sequence

from wardflow.operators.features import DOSE_ENCODED_DRUGS
from wardflow.plans import shared_sql as sql
from wardflow.schema import (
    DIAGNOSIS_FIELDS,
    FIELDS,
    INTEGER_PREDICTORS,
    TEXT_PREDICTORS,
)

_DIAGNOSIS_GROUP_COLUMNS = sql.expand_template(
    sql.diagnosis_group("@") + " AS @_group", DIAGNOSIS_FIELDS
)
_VISIT_FEATURE_COLUMNS = """
    TRY_CAST(number_outpatient::HUGEINT + number_emergency + number_inpatient AS BIGINT) AS total_visits,
    TRY_CAST(number_emergency + 2 * number_inpatient::HUGEINT AS BIGINT) AS service_utilization_index
"""
_DOSE_LEVEL = f"CASE {sql.strip('@')} WHEN 'Steady' THEN 1 WHEN 'Up' THEN 2 WHEN 'Down' THEN 2 ELSE 0 END"
_DOSE_LEVEL_COLUMNS = sql.expand_template(_DOSE_LEVEL + " AS @", DOSE_ENCODED_DRUGS)
DOSE_CHANGE_COUNT = sql.expand_template(
    f"({_DOSE_LEVEL} = 2)::INT", DOSE_ENCODED_DRUGS, " + "
)

_MEDIAN_IMPUTED = "coalesce(@::DOUBLE, median(@::DOUBLE) OVER ())"
_Z_SCORE = "(@ - avg(@) OVER ()) / coalesce(nullif(stddev_pop(@) OVER (), 0), 1)"
_LABEL_ENCODED = "(dense_rank() OVER (ORDER BY coalesce(@, 'Missing')) - 1)::INT"
_MODE_IMPUTED = "coalesce(@, (SELECT @ FROM t WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1))"
_NORMALIZED_ENCOUNTERS = (
    f"(SELECT * REPLACE ({sql.NORMALIZED_TEXT_COLUMNS}) FROM encounters)"
)
_LABELS = f"(SELECT row_id, {sql.LABEL} AS label FROM {sql.DEDUPED_ENCOUNTERS})"


def _aliased_expressions(template: str, columns: Sequence[str]) -> str:
    return sql.expand_template(f"{template} AS @", columns)


def _unpivot_text_columns(table: str, key: str) -> str:
    array_expr = f"[{sql.expand_template('@', TEXT_PREDICTORS)}]"
    return f"""(
        SELECT * FROM (SELECT {key}, generate_subscripts({array_expr}, 1) AS field, unnest({array_expr}) AS v FROM {table})
        WHERE v IS NOT NULL
    )"""


DIAGNOSIS_GROUPS = f"SELECT row_id, {_DIAGNOSIS_GROUP_COLUMNS} FROM encounters"

VISIT_FEATURES = f"SELECT row_id, {_VISIT_FEATURE_COLUMNS} FROM encounters"

MEDICATION_FEATURES = f"SELECT row_id, {_DOSE_LEVEL_COLUMNS}, {DOSE_CHANGE_COUNT} AS num_med_changes FROM encounters"

CLASS_BALANCE = f"""
    SELECT count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label = 1) AS positives,
        avg(label) AS positive_rate, negatives / nullif(positives, 0) AS class_ratio
    FROM {_LABELS}
"""

CLASS_WEIGHTS = f"""
    SELECT row_id, label, total / (2 * alike) AS balanced_weight,
        if(label = 1, 0.5 * ((total - alike) / alike), 1) AS positive_weight_low,
        if(label = 1, (total - alike) / alike, 1) AS positive_weight,
        if(label = 1, 1.5 * ((total - alike) / alike), 1) AS positive_weight_high
    FROM (SELECT *, count(*) OVER () AS total, count(*) OVER (PARTITION BY label) AS alike FROM {_LABELS})
"""

IMPUTE_MEDIAN = f"SELECT row_id, {_aliased_expressions(_MEDIAN_IMPUTED, INTEGER_PREDICTORS)} FROM encounters"

STANDARD_SCALE = f"SELECT row_id, {_aliased_expressions(_Z_SCORE, INTEGER_PREDICTORS)} FROM encounters"

IMPUTE_MODE = f"WITH t AS {_NORMALIZED_ENCOUNTERS} SELECT row_id, {_aliased_expressions(_MODE_IMPUTED, TEXT_PREDICTORS)} FROM t"

LABEL_ENCODE = f"SELECT row_id, {_aliased_expressions(_LABEL_ENCODED, TEXT_PREDICTORS)} FROM {_NORMALIZED_ENCOUNTERS}"

ONE_HOT_ENCODE = f"""
    WITH messages AS (SELECT * REPLACE ({sql.NORMALIZED_TEXT_COLUMNS}) FROM {sql.DEDUPED_MESSAGES}), pairs AS (
        SELECT field, v, (row_number() OVER (ORDER BY field, v) - 1)::INT AS place
        FROM {_unpivot_text_columns(_NORMALIZED_ENCOUNTERS, "row_id")} GROUP BY field, v
    ), held AS (
        SELECT message_id, list(place ORDER BY place) AS active
        FROM {_unpivot_text_columns("messages", "message_id")} JOIN pairs USING (field, v) GROUP BY message_id
    )
    SELECT message_id, (SELECT count(*) FROM pairs)::INT AS width, coalesce(active, []) AS active
    FROM messages LEFT JOIN held USING (message_id)
"""

UNSEEN_CATEGORIES = f"""
    WITH arrived AS (SELECT * REPLACE ({sql.NORMALIZED_TEXT_COLUMNS}) FROM {sql.DEDUPED_MESSAGES})
    SELECT {list(TEXT_PREDICTORS)}[field] AS column_name, v AS category, count(*) AS messages
    FROM {_unpivot_text_columns("arrived", "message_id")} ANTI JOIN {_unpivot_text_columns(_NORMALIZED_ENCOUNTERS, "row_id")} USING (field, v)
    GROUP BY field, v
"""

ASSEMBLE_FEATURES = f"""
    WITH t AS {sql.MODEL_READY}, filled AS (
        SELECT row_id, readmit_30d AS label, {_aliased_expressions(_MODE_IMPUTED, TEXT_PREDICTORS)},
            [{sql.expand_template(_MEDIAN_IMPUTED, INTEGER_PREDICTORS)}] AS numbers
        FROM t
    ), slots AS (
        SELECT row_id, generate_subscripts(numbers, 1) - 1 AS place, unnest(numbers) AS entry FROM filled
        UNION ALL SELECT row_id, 10 + dense_rank() OVER (ORDER BY field, v), 1 FROM {_unpivot_text_columns("filled", "row_id")}
    )
    SELECT row_id, label, (SELECT max(place) + 1 FROM slots)::INT AS width,
        coalesce(list(place::INT ORDER BY place) FILTER (entry <> 0), []) AS positions,
        coalesce(list(entry ORDER BY place) FILTER (entry <> 0), []) AS entries
    FROM filled JOIN slots USING (row_id) GROUP BY row_id, label
"""

_DERIVED_NUMERIC_FEATURES = [
    "total_visits",
    "service_utilization_index",
    "num_med_changes",
]
_NUMERIC_FEATURES = [
    *INTEGER_PREDICTORS,
    *DOSE_ENCODED_DRUGS,
    *_DERIVED_NUMERIC_FEATURES,
]
_FEATURES = [
    *(name for name in FIELDS[2:-1] if name not in DIAGNOSIS_FIELDS),
    *(f"{name}_group" for name in DIAGNOSIS_FIELDS),
    *_DERIVED_NUMERIC_FEATURES,
]

ENGINEERED_FEATURES = f"""
    WITH derived AS (
        SELECT * REPLACE ({_DOSE_LEVEL_COLUMNS}), {_DIAGNOSIS_GROUP_COLUMNS}, {_VISIT_FEATURE_COLUMNS}, {DOSE_CHANGE_COUNT} AS num_med_changes FROM {sql.MODEL_READY}
    ), filled AS (
        SELECT * REPLACE ({_aliased_expressions(f"coalesce({_MEDIAN_IMPUTED}, 0)", _NUMERIC_FEATURES)}) FROM derived
    )
    SELECT row_id, readmit_30d AS label,
        {", ".join(_aliased_expressions(_Z_SCORE if name in _NUMERIC_FEATURES else _LABEL_ENCODED, [name]) for name in _FEATURES)}
    FROM filled
"""

PATIENT_HISTORY_FEATURES = f"""
    SELECT row_id, patient_nbr, count(*) OVER earlier AS prior_stays,
        coalesce(sum(readmit_30d) OVER earlier, 0)::BIGINT AS prior_readmissions,
        avg(time_in_hospital) OVER earlier AS prior_mean_days,
        coalesce(len(list_distinct(flatten(list([diag_1, diag_2, diag_3]) OVER earlier))), 0) AS prior_diagnoses,
        last_value(row_id) OVER earlier AS previous_row_id,
        last_value(discharge_disposition_id) OVER earlier AS previous_discharge_id
    FROM {sql.MODEL_READY}
    WINDOW earlier AS (
        PARTITION BY patient_nbr, if(patient_nbr <> 9999999999, NULL, row_id)
        ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
"""
