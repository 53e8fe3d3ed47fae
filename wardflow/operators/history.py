"""Patient history features derived from prior stays, scaling to any number of stays per patient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
)

from wardflow.functions.numbers import widen_to_decimal
from wardflow.operators.frames import union_all
from wardflow.operators.ranking import with_running_totals
from wardflow.schema import (
    DIAGNOSIS_FIELDS,
    PATIENT_ID,
    ROW_ID,
    TARGET,
    UNIDENTIFIED_PATIENT_ID,
)
from wardflow.session import materialize

_DISCHARGE_COLUMN = "discharge_disposition_id"


def is_identified_patient(placeholder_id: int = UNIDENTIFIED_PATIENT_ID) -> Column:
    """Return whether the patient ID is neither null nor the placeholder. The result is never null."""
    return coalesce(col(PATIENT_ID) != placeholder_id, lit(False))


def build_history_features(
    model_ready_df: DataFrame, placeholder_id: int = UNIDENTIFIED_PATIENT_ID
) -> DataFrame:
    """Build features from the same patient's stays with a lower ``row_id``. Unidentified patients have no history.

    All counts are running totals. Distinct diagnoses are counted by attributing each code to its first stay.
    """
    stays_df = materialize(
        model_ready_df.select(
            ROW_ID,
            PATIENT_ID,
            TARGET,
            "time_in_hospital",
            _DISCHARGE_COLUMN,
            *DIAGNOSIS_FIELDS,
        )
    )
    identified_df = stays_df.filter(is_identified_patient(placeholder_id))
    new_diagnosis_counts_df = (
        identified_df.select(
            PATIENT_ID,
            ROW_ID,
            explode(array_compact(array(*DIAGNOSIS_FIELDS))).alias("code"),
        )
        .groupBy(PATIENT_ID, "code")
        .agg(F.min(ROW_ID).alias(ROW_ID))
        .groupBy(ROW_ID)
        .count()
    )
    measures = {
        "stays": lit(1),
        "readmissions": col(TARGET),
        "days": widen_to_decimal(coalesce("time_in_hospital", lit(0))),
        "timed": isnotnull("time_in_hospital").cast("int"),
        "codes": coalesce("count", lit(0)),
    }
    measures_df = (
        identified_df.drop(*DIAGNOSIS_FIELDS)
        .join(new_diagnosis_counts_df, ROW_ID, "left")
        .withColumns(measures)
    )
    totals_df = with_running_totals(measures_df, [PATIENT_ID], [ROW_ID], list(measures))
    previous_stay_df = totals_df.selectExpr(
        PATIENT_ID,
        "stays_before + 1 stays_before",
        f"{ROW_ID} previous_row_id",
        f"{_DISCHARGE_COLUMN} previous_discharge_id",
    )
    features_df = totals_df.join(
        previous_stay_df, [PATIENT_ID, "stays_before"], "left"
    ).selectExpr(
        ROW_ID,
        PATIENT_ID,
        "stays_before AS prior_stays",
        "readmissions_before AS prior_readmissions",
        "try_divide(double(days_before), timed_before) AS prior_mean_days",
        "codes_before AS prior_diagnoses",
        "previous_row_id",
        "previous_discharge_id",
    )
    unidentified_df = stays_df.filter(~is_identified_patient(placeholder_id)).select(
        ROW_ID, PATIENT_ID
    )
    return union_all([features_df, unidentified_df]).fillna(
        0, ["prior_stays", "prior_readmissions", "prior_diagnoses"]
    )
