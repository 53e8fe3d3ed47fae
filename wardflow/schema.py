"""Input table schemas, column groups and missing-value markers."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_ID = "row_id"
MESSAGE_ID = "message_id"
ENCOUNTER_ID = "encounter_id"
PATIENT_ID = "patient_nbr"
OUTCOME = "readmitted"
TARGET = "readmit_30d"

ID_FIELDS = (ENCOUNTER_ID, PATIENT_ID)
CODE_FIELDS = ("admission_type_id", "discharge_disposition_id", "admission_source_id")
DIAGNOSIS_FIELDS = ("diag_1", "diag_2", "diag_3")
LAB_RESULT_FIELDS = ("max_glu_serum", "a1cresult")
PRIOR_VISIT_FIELDS = ("number_outpatient", "number_emergency", "number_inpatient")
STAY_COUNT_FIELDS = ("num_lab_procedures", "num_procedures", "num_medications")
MEASURE_FIELDS = (
    "time_in_hospital",
    *STAY_COUNT_FIELDS,
    *PRIOR_VISIT_FIELDS,
    "number_diagnoses",
)

# The drug columns, in source extract order.
DRUG_FIELDS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# The 50 fields of an encounter record, in source extract order.
FIELDS = (
    *ID_FIELDS,
    "race",
    "gender",
    "age",
    "weight",
    *CODE_FIELDS,
    "time_in_hospital",
    "payer_code",
    "medical_specialty",
    *STAY_COUNT_FIELDS,
    *PRIOR_VISIT_FIELDS,
    *DIAGNOSIS_FIELDS,
    "number_diagnoses",
    *LAB_RESULT_FIELDS,
    *DRUG_FIELDS,
    "change",
    "diabetesmed",
    OUTCOME,
)

INTEGER_PREDICTORS = (*CODE_FIELDS, *MEASURE_FIELDS)
INTEGER_FIELDS = (*ID_FIELDS, *INTEGER_PREDICTORS)
TEXT_FIELDS = tuple(name for name in FIELDS if name not in INTEGER_FIELDS)
TEXT_PREDICTORS = tuple(name for name in TEXT_FIELDS if name != OUTCOME)

# Fields that are known to be more than 40% missing.
SPARSE_FIELDS = ("weight", "payer_code", "medical_specialty")

# Lineage of a landed record; sorting by these columns restores delivery order.
LINEAGE_COLUMNS = ("batch_id", "file_name", "line_no")

# Sentinel ID shared by all unidentified patients.
UNIDENTIFIED_PATIENT_ID = 9_999_999_999

# Placeholder that the hospital source systems use for unknown values.
MISSING_PLACEHOLDER = "?"

# Strings parsed as null in landing files.
LANDING_NULL_MARKERS = ("", "NULL", "null")

# Missing-value markers commonly written by spreadsheets and dataframe tools.
MISSING_VALUE_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Default normalized header for hospital quality files, used when no file has arrived yet.
HOSPITAL_FIELDS = (
    "site_id",
    "site_name",
    "citytown",
    "rgion",
    "check_code",
    "check_title",
    "score_",
    "sample__size",
    "waittime_h",
    "remark_1",
    "period_end",
)

RECORD_SCHEMA = StructType(
    [
        StructField(name, LongType() if name in INTEGER_FIELDS else StringType())
        for name in FIELDS
    ]
)

INPUT_SCHEMAS = {
    "encounters": StructType([StructField(ROW_ID, LongType()), *RECORD_SCHEMA]),
    "encounter_feed": StructType(
        [
            StructField(MESSAGE_ID, LongType()),
            StructField("sent_at", TimestampNTZType()),
            *RECORD_SCHEMA,
        ]
    ),
    "landing_lines": StructType(
        [
            StructField("batch_id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("line_text", StringType()),
        ]
    ),
    "hospital_lines": StructType(
        [
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("line_text", StringType()),
        ]
    ),
    "risk_scores": StructType(
        [
            StructField(ENCOUNTER_ID, LongType()),
            StructField("model_name", StringType()),
            StructField("label", IntegerType()),
            StructField("score", DoubleType()),
            StructField("scored_at", TimestampNTZType()),
        ]
    ),
    "discharge_codes": StructType(
        [
            StructField("discharge_disposition_id", LongType()),
            StructField("description", StringType()),
        ]
    ),
}
