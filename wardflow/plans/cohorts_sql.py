"""DuckDB reference queries for the jobs in :mod:`wardflow.plans.cohorts`."""

from wardflow.plans import shared_sql as sql
from wardflow.plans.cleaning_sql import CLEAN_LOOKUP
from wardflow.plans.features_sql import DOSE_CHANGE_COUNT

_LABELED_ENCOUNTERS = f"(SELECT *, {sql.LABEL} AS label FROM {sql.DEDUPED_ENCOUNTERS})"
_READMISSION_COUNTS = "count(*) AS encounter_count, sum(label)::BIGINT AS readmissions"

READMISSION_BY_DISCHARGE = f"""
    SELECT discharge_disposition_id,
        (SELECT min(description) FROM ({CLEAN_LOOKUP}) WHERE discharge_disposition_id = s.discharge_disposition_id)
            AS description,
        {_READMISSION_COUNTS}, avg(label) AS readmission_rate
    FROM {_LABELED_ENCOUNTERS} s GROUP BY discharge_disposition_id
"""

READMISSION_BY_COHORT = f"""
    SELECT {sql.diagnosis_group("diag_1")} AS diag_1_group, {sql.AGE_MIDPOINT} AS age_midpoint,
        {_READMISSION_COUNTS}, avg(label) AS readmission_rate,
        avg(number_outpatient::HUGEINT + number_emergency + number_inpatient) AS mean_total_visits,
        avg({DOSE_CHANGE_COUNT}) AS mean_med_changes
    FROM {_LABELED_ENCOUNTERS} GROUP BY 1, 2
"""

REPEAT_PATIENTS = f"""
    SELECT patient_nbr, {_READMISSION_COUNTS}, TRY_CAST(sum(time_in_hospital) AS BIGINT) AS total_days,
        median(time_in_hospital::DOUBLE) AS median_days,
        first(encounter_id ORDER BY row_id) AS first_encounter_id,
        last(encounter_id ORDER BY row_id) AS last_encounter_id
    FROM {_LABELED_ENCOUNTERS} WHERE patient_nbr IS NOT NULL GROUP BY patient_nbr HAVING count(*) > 1
"""
