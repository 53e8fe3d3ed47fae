"""Small input tables for tests. All records and their data quality issues are synthetic."""

import itertools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardflow.schema import (
    DIAGNOSIS_FIELDS,
    DRUG_FIELDS,
    FIELDS,
    INPUT_SCHEMAS,
    INTEGER_FIELDS,
    INTEGER_PREDICTORS,
    TEXT_FIELDS,
)

MAX_BIGINT = 2**63 - 1

# The last two strings sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "\t",
        "?",
        " ? ",
        "?\xa0",
        "None",
        "NULL",
        " NULL ",
        "nan",
        "Missing",
        "#",
        "\\",
        "\\N",
    ),
    *(
        'say "no", twice',
        '"',
        '""',
        "two\nlines",
        "old\rend",
        "both\r\nends",
        "tail\n",
        "x" * 6000,
    ),
    *(
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{IDEOGRAPHIC SPACE}wide\N{EM SPACE}",
    ),
    *("nul\x00", "\x00", "\N{BYTE ORDER MARK}a", "\x1a", "a\N{LINE SEPARATOR}b\x85"),
    *("\N{FULLWIDTH TILDE}", "\N{HOSPITAL}"),
]
TYPICAL_VALUES = {
    "gender": ["Male", " MALE ", "female", "\tFemale", "Female\xa0", "M", "male\n"],
    "age": [
        "[70-80)",
        "[0-10) ",
        "[1-2)",
        "90+",
        "about 45-50 or 50-55",
        f"{MAX_BIGINT}-{MAX_BIGINT}",
        f"{10**25}-1",
    ],
    "readmitted": ["<30", "<30", " <30 ", "\t<30", ">30", "NO", "no\xa0"],
    **dict.fromkeys(
        DIAGNOSIS_FIELDS,
        [
            "411",
            "0411",
            "4.11e2",
            "411d",
            "459.3",
            "785",
            "250.",
            "250.99",
            "251",
            "V41",
            " 38\t",
        ],
    ),
    **dict.fromkeys(
        DRUG_FIELDS, ["No", "No", "Steady", " Steady", "Up", "up", "Down\xa0"]
    ),
}
EDGE_CASE_INTEGER_STRINGS = [
    *(
        "",
        "NULL",
        '"null"',
        "Null",
        "?",
        "+7",
        "-0",
        '"12"',
        '" 12"',
        "\t3",
        "4.5",
        ".5",
        "4.",
        "1e1",
        "1e999",
        "7d",
    ),
    *(
        "NaN",
        "Infinity",
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
        str(-MAX_BIGINT - 1),
        "0" * 25 + "1",
    ),
    "\N{ARABIC-INDIC DIGIT THREE}",
]
EDGE_CASE_CSV_FIELDS = [
    *('"a, b"', ' "padded " ', '"say ""no"""', '""'),
    *("back\\slash", "\ttab", "NULL", " null ", "None", " ? "),
]
HOSPITAL_HEADER = (
    " Site ID ,Site Name,City/Town,R\N{LATIN SMALL LETTER E WITH ACUTE}gion,Check Code,Check Title,Score (%),"
    "Sample  Size,Wait-Time [h],Remark #1,Period End"
)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_line_files(base_dir: Path, lines: list[dict]) -> None:
    """Write a line table out as its source files. Rows must be grouped by file and in line order."""
    for path, rows in itertools.groupby(
        lines, lambda row: base_dir / str(row.get("batch_id", "")) / row["file_name"]
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(row["line_text"] + "\n" for row in rows), encoding="utf-8"
        )


def make_encounter(**overrides) -> dict:
    """Build an encounter record from default values and the given overrides."""
    defaults = (
        dict.fromkeys(INTEGER_FIELDS, 1)
        | dict.fromkeys(TEXT_FIELDS, "No")
        | dict.fromkeys(DIAGNOSIS_FIELDS, "411")
    )
    return {name: defaults[name] for name in FIELDS} | overrides


def line(**overrides) -> str:
    """Format a :func:`make_encounter` record as a CSV line, without quoting or escaping the values."""
    return ",".join(map(str, make_encounter(**overrides).values()))


def make_line_rows(lines: list[str], **file_metadata) -> list[dict]:
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all six tables with nulls, duplicates, padding, extreme values and a hot key on a third of the rows."""
    rng = random.Random(7)
    records = [_make_edge_case_encounter(rng) for _ in range(240)]
    records += records[:20]
    row_ids = rng.sample(range(-50, 1000), len(records))
    messages = [
        {
            "message_id": message_id,
            "sent_at": rng.choice([None, *[_random_timestamp(rng)] * 4]),
            **_make_edge_case_encounter(rng, 260),
        }
        for message_id in range(120)
    ]
    return {
        "encounters": [
            {"row_id": row_id, **record} for row_id, record in zip(row_ids, records)
        ],
        "encounter_feed": rng.sample(messages + messages[:10] + messages[:1] * 60, 190),
        "landing_lines": _make_edge_case_landing_lines(rng),
        "hospital_lines": _make_edge_case_hospital_lines(),
        "risk_scores": _make_edge_case_scores(rng),
        "discharge_codes": [
            {
                "discharge_disposition_id": rng.choice([None, 0, 1, 2, 3, 50]),
                "description": text,
            }
            for text in EDGE_CASE_STRINGS * 2
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 3, 1) + timedelta(
        days=rng.randrange(3), microseconds=rng.choice([-1, 0])
    )


def _random_encounter_id(rng: random.Random, num_ids: int = 200) -> int | None:
    return rng.choices([1, None, rng.randrange(num_ids)], [6, 1, 11])[0]


def _make_edge_case_encounter(rng: random.Random, num_ids: int = 200) -> dict:
    values = {
        "encounter_id": _random_encounter_id(rng, num_ids),
        "patient_nbr": rng.choice([9, None, rng.randrange(25)]),
    }
    for name in INTEGER_PREDICTORS:
        values[name] = rng.choices([rng.randrange(6), None, -4, 90], [16, 2, 1, 1])[0]
    for name in TEXT_FIELDS:
        values[name] = rng.choice(
            EDGE_CASE_STRINGS
            if rng.random() < 0.25
            else TYPICAL_VALUES.get(name, ["A", "B ", "a"])
        )
    emergency_count = rng.choices([0, 1, MAX_BIGINT, -MAX_BIGINT // 3], [40, 4, 2, 1])[
        0
    ]
    overrides = {
        "num_procedures": None,
        "examide": None,
        "admission_type_id": 3,
        "number_emergency": emergency_count,
    }
    return make_encounter(**values | overrides)


def _make_edge_case_landing_lines(rng: random.Random) -> list[dict]:
    header = ",".join(FIELDS)

    def make_valid_lines() -> list[str]:
        return [
            line(
                encounter_id=_random_encounter_id(rng, 30) or "",
                race=text,
                diag_1=text,
                num_medications=rng.randrange(9),
            )
            for text in EDGE_CASE_CSV_FIELDS
        ]

    files = {
        (1, "b.csv"): [
            *make_valid_lines(),
            line(readmitted='"<30, unclosed'),
            line(encounter_id=77, patient_nbr=MAX_BIGINT),
        ],
        (1, "B.csv"): [text.replace(",", " , ") for text in make_valid_lines()],
        (1, "bare.csv"): [],
        (2, "b.csv"): [
            *make_valid_lines(),
            "",
            header,
            line()[:-9],
            line() + ",more",
            line(race='"unclosed'),
        ],
        (3, "n.csv"): [
            line(encounter_id=100 + i, time_in_hospital=text)
            for i, text in enumerate(EDGE_CASE_INTEGER_STRINGS)
        ],
        (3, "i.csv"): [line(encounter_id=text) for text in EDGE_CASE_INTEGER_STRINGS],
        (10, "a.csv"): [
            *make_valid_lines(),
            line(encounter_id=78, num_medications=500, readmitted="<30"),
        ],
    }
    return [
        row
        for (batch_id, file_name), lines in files.items()
        for row in make_line_rows(
            [header, *lines], batch_id=batch_id, file_name=file_name
        )
    ]


def _make_edge_case_hospital_lines() -> list[dict]:
    quoted_header = ",".join(f'"{name.upper()}"' for name in HOSPITAL_HEADER.split(","))
    lines = [
        'S1,"\N{EM SPACE}Clinic, East ""Wing"" ",Town,NA,C1,Title,N/A, 76 ,2.5,,2024-06-30',
        'S2, "NULL",?, NA,C2,\t,"7",+8,1e3,NaN,2024-06-30,surplus',
        "S3,Short",
        "",
        ",,",
    ]
    return [
        *make_line_rows([HOSPITAL_HEADER, *lines, lines[0]], file_name="a.csv"),
        *make_line_rows(
            [quoted_header, f"S4,,,,,,high,{MAX_BIGINT + 1},  "], file_name="b.csv"
        ),
        *make_line_rows([HOSPITAL_HEADER], file_name="bare.csv"),
    ]


def _make_edge_case_scores(rng: random.Random) -> list[dict]:
    edge_scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        0.5,
        7.5,
        math.nextafter(0.29, 0),
        math.nextafter(0.5, 0),
    ]
    samplers_by_model = {
        "smooth": lambda label: (label, rng.random() * 0.6 + 0.4 * (label == 1)),
        "percents": lambda label: (
            label,
            rng.randrange(15, 60 + 25 * (label == 1)) / 100,
        ),
        "edges": lambda label: (label, rng.choice(edge_scores)),
        "constant": lambda label: (label, 0.1),
        "no positives": lambda _: (0, rng.random()),
        "No Positives": lambda _: (1, rng.random()),
        "unlabelled": lambda _: (None, 0.9),
    }
    rows = [
        {
            "encounter_id": 5,
            "model_name": "once",
            "label": 1,
            "score": 0.8,
            "scored_at": _random_timestamp(rng),
        }
    ]
    for model_name, sampler in samplers_by_model.items():
        for _ in range(120):
            label, score = sampler(rng.choices([0, 1, None, -1], [12, 6, 1, 1])[0])
            prediction = {
                "model_name": model_name,
                "label": label,
                "score": score,
                "scored_at": _random_timestamp(rng),
            }
            rows.append({"encounter_id": _random_encounter_id(rng, 230), **prediction})
    return rows + rows[1:30]
