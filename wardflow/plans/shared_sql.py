"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They share only column lists and null markers with the Spark code, and express each rule as directly as possible,
without optimizing for scale.
"""

from collections.abc import Iterable

from wardflow.schema import (
    DIAGNOSIS_FIELDS,
    FIELDS,
    INTEGER_FIELDS,
    LAB_RESULT_FIELDS,
    MEASURE_FIELDS,
    MISSING_VALUE_MARKERS,
    SPARSE_FIELDS,
    TEXT_FIELDS,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    return expand_template(f"({template})", names, " UNION ALL ")


def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def tidy(expr: str) -> str:
    without_placeholder = f"nullif({expr}, '?')"
    return f"nullif({strip(without_placeholder)}, '')"


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def decimal(expr: str) -> str:
    return f"CASE WHEN {is_decimal(expr)} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def nullify_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_VALUE_MARKERS} THEN {expr} END"


def deduplicate_by_encounter(relation: str, order_by: str = "row_id") -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY {order_by}) = 1)"


def gender(trimmed_expr: str) -> str:
    return f"CASE lower({trimmed_expr}) WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' ELSE 'Unknown' END"


def category(expr: str, default: str, null_markers: str = "'', '?'") -> str:
    return f"CASE WHEN trim({expr}, ' ') NOT IN ({null_markers}) THEN trim({expr}, ' ') ELSE '{default}' END"


def staged(relation: str) -> str:
    dropped_columns = [*SPARSE_FIELDS, "citoglipton"]
    column_exprs = {
        name: f"trim({name}, ' ')"
        for name in TEXT_FIELDS
        if name not in dropped_columns
    }
    column_exprs |= {
        "race": category("race", "Unknown"),
        "gender": gender(column_exprs["gender"]),
    }
    column_exprs |= {name: category(name, "None") for name in LAB_RESULT_FIELDS}
    replacements = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return f"""(
        SELECT * EXCLUDE ({expand_template("@", dropped_columns)}) REPLACE ({replacements}),
            coalesce(trim(readmitted, ' ') = '<30', false)::INT AS readmit_30d
        FROM (SELECT * FROM {relation} WHERE {HAS_DIAGNOSES})
    )"""


def with_outlier_flags(
    relation: str, learned_from: str | None = None, if_null: str = "NULL"
) -> str:
    quartiles = expand_template(
        "quantile_cont(@::DOUBLE, [0.25, 0.75]) AS q_@", MEASURE_FIELDS
    )
    iqr_margin = "1.5 * (q_@[2] - q_@[1])"
    flags = expand_template(
        f"coalesce(@ NOT BETWEEN q_@[1] - {iqr_margin} AND q_@[2] + {iqr_margin}, {if_null}) AS outlier_@",
        MEASURE_FIELDS,
    )
    return f"""(
        SELECT *, {expand_template("outlier_@", MEASURE_FIELDS, " OR ")} AS flagged_outlier
        FROM (SELECT r.*, {flags} FROM {relation} r, (SELECT {quartiles} FROM {learned_from or relation}))
    )"""


def split(relation: str, unquoted_expr: str) -> str:
    """Parse ``line_text`` into a ``fields`` array, applying ``unquoted_expr`` to each unquoted field ``f``."""
    return f"""(
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',( *"(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda f: CASE
                WHEN regexp_matches(f, '^ *"') THEN replace(regexp_extract(f, '^ *"((?:[^"]|"")*)', 1), '""', '"')
                ELSE {unquoted_expr}
            END
        ) AS fields
        FROM {relation}
    )"""


def diagnosis_group(code: str) -> str:
    return f"""list_transform([{decimal(strip(code))}], lambda v: CASE
        WHEN v BETWEEN 140 AND 239 THEN 'Neoplasms'
        WHEN floor(v) = 250 THEN 'Diabetes'
        WHEN v BETWEEN 390 AND 459 OR v = 785 THEN 'Circulatory'
        WHEN v BETWEEN 460 AND 519 OR v = 786 THEN 'Respiratory'
        WHEN v BETWEEN 520 AND 579 OR v = 787 THEN 'Digestive'
        WHEN v BETWEEN 580 AND 629 OR v = 788 THEN 'Genitourinary'
        WHEN v BETWEEN 710 AND 739 THEN 'Musculoskeletal'
        WHEN v BETWEEN 800 AND 999 THEN 'Injury'
        ELSE 'Other'
    END)[1]"""


HAS_DIAGNOSES = expand_template("@ IS NOT NULL", DIAGNOSIS_FIELDS, " AND ")
HAS_USABLE_DIAGNOSES = expand_template(
    "coalesce(@, '') NOT IN ('', '?')", DIAGNOSIS_FIELDS, " AND "
)
LABEL = f"coalesce({strip('readmitted')} = '<30', false)::INT"
AGE_MIDPOINT = """TRY_CAST((
    TRY_CAST(regexp_extract(age, '([0-9]+)-([0-9]+)', 1) AS HUGEINT)
    + TRY_CAST(regexp_extract(age, '([0-9]+)-([0-9]+)', 2) AS HUGEINT)
) // 2 AS BIGINT)"""
NORMALIZED_TEXT_COLUMNS = expand_template(f"{tidy('@')} AS @", TEXT_FIELDS)

DEDUPED_ENCOUNTERS = deduplicate_by_encounter("encounters")
STAGED = staged("encounters")
MODEL_READY = f"(SELECT * REPLACE ({NORMALIZED_TEXT_COLUMNS}), {LABEL} AS readmit_30d FROM {DEDUPED_ENCOUNTERS})"
DEDUPED_MESSAGES = "(SELECT DISTINCT * FROM encounter_feed)"

LANDED_LINES = f"""(
    SELECT * REPLACE (list_transform(fields, lambda f: CASE WHEN f NOT IN ('', 'NULL', 'null') THEN f END) AS fields)
    FROM {split("landing_lines", "trim(f, ' ')")}
    WHERE line_no <> 1
)"""
LANDED_TEXT_RECORDS = f"""(
    SELECT batch_id, file_name, line_no, line_text, len(fields)::INT AS field_count,
        {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(FIELDS, start=1))}
    FROM {LANDED_LINES}
)"""
_FIRST_BAD_INTEGER = expand_template(
    f"WHEN @ IS NOT NULL AND {integer('@')} IS NULL THEN '@'", INTEGER_FIELDS, " "
)
VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN field_count <> 50 THEN 'field_count' WHEN column_name NOT NULL THEN 'bad_integer' END AS reason
    FROM (SELECT *, CASE WHEN field_count <> 50 THEN NULL {_FIRST_BAD_INTEGER} END AS column_name FROM {LANDED_TEXT_RECORDS})
)"""
TYPED_RECORD_COLUMNS = "batch_id, file_name, line_no, " + ", ".join(
    f"TRY_CAST({name} AS BIGINT) AS {name}" if name in INTEGER_FIELDS else name
    for name in FIELDS
)

EVALUABLE_SCORES = (
    "(SELECT * FROM risk_scores WHERE label IN (0, 1) AND NOT isnan(score))"
)
CONFUSION_TEMPLATE = """
    count(*) FILTER (label = 0 AND score < @) AS tn, count(*) FILTER (label = 0 AND score >= @) AS fp,
    count(*) FILTER (label = 1 AND score < @) AS fn, count(*) FILTER (label = 1 AND score >= @) AS tp
"""
CONFUSION_AT_DEFAULT_THRESHOLD = expand_template(CONFUSION_TEMPLATE, ["0.5"])
METRICS = """
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""
