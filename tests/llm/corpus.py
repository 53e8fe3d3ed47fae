"""Small test corpora with edge-case rows. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from wardflow.llm.tokenizing import DEFAULT_TOKENIZER

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row_key row others content digest key root score kept shard slot size seam term position start index_id label "
    "part bucket n_tokens sort_key payload fingerprint held_out count a.b"
).split()

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

_SYLLABLES = "ka lo mi ren tu sha vel do ri pan es ot ul bra nim go".split()
_FUNCTION_WORDS = "a of the to in and is it".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, tokens = random.Random(seed), []
    for i in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        tokens.append(
            word.capitalize() if i % 11 == 0 else f"{word}." if i % 11 == 10 else word
        )
    return " ".join(tokens)


LEAKED_TEXT = prose(900, 25)
LONG_TEXT = prose(901, 40_000)

DOCUMENTS = [
    *((doc_id, prose(doc_id), "xx") for doc_id in range(20)),
    (20, None, None),
    (21, "", "xx"),
    (22, " \t\r\n\x0b\x0c", "yy"),
    (23, "12 + 34 = 46!", None),
    (24, "Word", "xx"),
    (25, "wORD", "yy"),
    (26, "Ünï ÇODE İ ẞ 😀 漢字 \x00 <|endoftext|>  two  spaces  \n", "yy"),
    (27, LONG_TEXT, "xx"),
    (28, prose(1), None),
    (29, prose(1).replace(" ", "  "), "xx"),
    (30, prose(1).replace(" ", "\n\n"), "xx"),
    (31, f"{prose(31)} {LEAKED_TEXT.upper()} {prose(32)}", "xx"),
    (33, "BUY!! NOW!! " * 60, "xx"),
    (34, f"{LONG_TEXT} and one more", "xx"),
    *[(35, prose(35), "xx")] * 3,
    (None, prose(36), "xx"),
    (None, prose(37), None),
    (None, None, None),
    (-(2**63), prose(2), "xx"),
    (2**63 - 1, prose(38), "xx"),
]

_LARGE_HTML = f"<p>{prose(1, 200)}</p>\r\n\r\nWARC/1.1\r\n"

EDGE_CASE_TABLES = {
    "documents": DOCUMENTS,
    "labels": [(doc_id, 1, doc_id % 2) for doc_id in range(24)]
    + [(1, 0, 0), (None, 1, 1), (24, None, None), (99, 1, 7)],
    "benchmark": [
        (9, LEAKED_TEXT),
        (10, LEAKED_TEXT),
        (10, LEAKED_TEXT),
        (11, "word"),
        (12, None),
        (13, "?!"),
        (None, "漢字"),
    ],
    "pages": [
        *(
            (page_id, f"https://example.org/{page_id}", _LARGE_HTML)
            for page_id in (3, 7, 5)
        ),
        *[(7, "https://example.org/7", _LARGE_HTML)] * 2,
        (None, "https://example.org/unnamed", _LARGE_HTML),
        *(
            (page_id, "https://example.org/ä b\r\nX: 1", "é" * 500)
            for page_id in (10, 11)
        ),
        *((page_id, None, "x" * 999) for page_id in (12, 13)),
        (14, "", None),
        (15, "https://example.org/long", LONG_TEXT),
        (0, "https://example.org/", ""),
    ],
}


def write_corpus(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all four tables as Parquet with ``COLLIDING_COLUMNS`` appended. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        base_columns = {
            column: pa.array([row[i] for row in rows], schema[column])
            for i, column in enumerate(schema)
        }
        extra_columns = {
            column: pa.array([column] * len(rows), pa.string())
            for column in COLLIDING_COLUMNS
        }
        pq.write_table(
            pa.table(base_columns | extra_columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(SCHEMAS[name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def make_docs_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
