"""Column expressions for clinical fields: gender, readmission, diagnosis group, dose level and prior utilization."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from wardflow.functions.columns import any_of
from wardflow.functions.text import matches_any_word

UNKNOWN = "Unknown"
NOT_TESTED = "None"

# Readmission outcome values.
WITHIN_30_DAYS = "<30"
NOT_WITHIN_30_DAYS = (">30", "no")

# Inclusive ICD-9 code ranges per clinical group. Diabetes covers 250 and all its subcodes.
DIAGNOSIS_RANGES = {
    "Neoplasms": [(140, 239)],
    "Diabetes": [(250, math.nextafter(251, 250))],
    "Circulatory": [(390, 459), (785, 785)],
    "Respiratory": [(460, 519), (786, 786)],
    "Digestive": [(520, 579), (787, 787)],
    "Genitourinary": [(580, 629), (788, 788)],
    "Musculoskeletal": [(710, 739)],
    "Injury": [(800, 999)],
}
OTHER_DIAGNOSIS = "Other"

# Ordinal encoding of medication column values; any other value maps to 0.
DOSE_CHANGED = 2
DOSE_LEVELS = {"No": 0, "Steady": 1, "Up": DOSE_CHANGED, "Down": DOSE_CHANGED}


def standardize_gender(text: Column, *, any_padding: bool = False) -> Column:
    """Map male to ``M`` and female to ``F`` (case-insensitive), and anything else, including null, to ``Unknown``."""
    return (
        when(matches_any_word(text, "male", any_padding=any_padding), "M")
        .when(matches_any_word(text, "female", any_padding=any_padding), "F")
        .otherwise(UNKNOWN)
    )


def recode_readmitted(outcome: Column) -> Column:
    """Return the string ``True`` for readmission within 30 days, ``False`` for later or no readmission, else null."""
    is_within_30d = matches_any_word(outcome, WITHIN_30_DAYS, any_padding=True)
    is_late_or_none = matches_any_word(outcome, *NOT_WITHIN_30_DAYS, any_padding=True)
    return when(is_within_30d, "True").when(is_late_or_none, "False")


def readmit_flag(outcome: Column) -> Column:
    """Return 1 for readmission within 30 days, otherwise 0 (including null). Expects an already cleaned outcome."""
    return when(outcome == WITHIN_30_DAYS, 1).otherwise(0)


def diagnosis_group(code: Column) -> Column:
    """Map a numeric ICD-9 code to its clinical group. Codes are not rounded, so 459.3 is ``Other``, as is null."""
    group_exprs = [
        when(any_of(code.between(low, high) for low, high in ranges), group)
        for group, ranges in DIAGNOSIS_RANGES.items()
    ]
    return coalesce(*group_exprs, lit(OTHER_DIAGNOSIS))


def dose_level(entry: Column) -> Column:
    """Encode a dose as 0 (not given), 1 (steady) or 2 (changed). Matching is case- and whitespace-sensitive."""
    level_map = create_map(
        *(lit(item) for pair in DOSE_LEVELS.items() for item in pair)
    )
    return coalesce(try_element_at(level_map, entry), lit(0))


def total_visits(outpatient: Column, emergency: Column, inpatient: Column) -> Column:
    """Return the total number of prior visits, or null if any count is null."""
    return outpatient + emergency + inpatient


def service_utilization_index(emergency: Column, inpatient: Column) -> Column:
    """Return prior acute care utilization, weighting an inpatient stay twice as much as an emergency visit."""
    return emergency + 2 * inpatient
