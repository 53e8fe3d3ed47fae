"""Jobs that report readmissions by cohort. Encounters are deduplicated, keeping the first record of each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, max_by, min_by

from wardflow.functions.clinical import total_visits
from wardflow.functions.numbers import range_midpoint, widen_to_decimal
from wardflow.operators.cleaning import strip_strings, clean_strings
from wardflow.operators.encounters import deduplicate_encounters
from wardflow.operators.features import (
    LABEL,
    DOSE_ENCODED_DRUGS,
    with_diagnosis_groups,
    with_label,
    with_medication_features,
)
from wardflow.operators.quantiles import frequency_distribution, quantile
from wardflow.schema import (
    PRIOR_VISIT_FIELDS,
    ENCOUNTER_ID,
    MISSING_VALUE_MARKERS,
    PATIENT_ID,
    ROW_ID,
)
from wardflow.sources import inputs


def readmission_by_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate for each discharge disposition.

    Both sides are aggregated to one row per code before the join, so duplicate lookup rows cannot inflate the counts.
    """
    join_key = "discharge_disposition_id"
    lookup = clean_strings(
        inputs.discharge_codes(spark, data_dir), marks=MISSING_VALUE_MARKERS
    )
    descriptions = lookup.groupBy(join_key).agg(
        F.min("description").alias("description")
    )
    return descriptions.join(
        _load_labeled_encounters(spark, data_dir)
        .groupBy(join_key)
        .agg(*_readmission_aggregates()),
        join_key,
        "right",
    )


def readmission_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmissions, prior visits and dose changes by primary diagnosis group and age."""
    records = with_medication_features(
        strip_strings(
            with_label(inputs.encounters(spark, data_dir)), DOSE_ENCODED_DRUGS
        )
    )
    prior_visits = total_visits(
        *(col(name).cast("double") for name in PRIOR_VISIT_FIELDS)
    )
    encounters = deduplicate_encounters(records.withColumn("visits", prior_visits))
    encounters = with_diagnosis_groups(
        strip_strings(encounters, ["diag_1"]), ["diag_1"]
    )
    return encounters.groupBy(
        "diag_1_group", range_midpoint(col("age")).alias("age_midpoint")
    ).agg(
        *_readmission_aggregates(),
        avg("visits").alias("mean_total_visits"),
        avg("num_med_changes").alias("mean_med_changes"),
    )


def repeat_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patients with two or more encounters.

    Encounters are pre-aggregated by patient and length of stay to handle skew: the placeholder ID shared by all
    unidentified patients is reduced to a few dozen rows before the median is computed.
    """
    stay_distribution = frequency_distribution(
        _load_labeled_encounters(spark, data_dir).filter(isnotnull(PATIENT_ID)),
        [PATIENT_ID],
        "time_in_hospital",
        count("*").alias("stays"),
        F.sum(LABEL).alias("readmissions"),
        F.sum(widen_to_decimal(col("time_in_hospital"))).alias("days"),
        F.min(ROW_ID).alias("first_row"),
        F.max(ROW_ID).alias("last_row"),
        min_by(ENCOUNTER_ID, ROW_ID).alias("first_id"),
        max_by(ENCOUNTER_ID, ROW_ID).alias("last_id"),
    )
    patients = stay_distribution.groupBy(PATIENT_ID).agg(
        F.sum("stays").alias("encounter_count"),
        F.sum("readmissions").alias("readmissions"),
        F.sum("days").try_cast("bigint").alias("total_days"),
        quantile(0.5).alias("median_days"),
        min_by("first_id", "first_row").alias("first_encounter_id"),
        max_by("last_id", "last_row").alias("last_encounter_id"),
    )
    return patients.filter("encounter_count > 1")


def _load_labeled_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_encounters(with_label(inputs.encounters(spark, data_dir)))


def _readmission_aggregates() -> list[Column]:
    return [
        count("*").alias("encounter_count"),
        F.sum(LABEL).alias("readmissions"),
        avg(LABEL).alias("readmission_rate"),
    ]
