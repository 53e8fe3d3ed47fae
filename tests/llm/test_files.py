"""Test tokenization and the WARC and token record files: round trips, determinism, corruption and commits."""

import gzip
import hashlib
import io
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm import corpus
from wardflow.llm import file_sets, token_records, warc
from wardflow.llm.tokenizing import Encoder

FRAGMENTS = [
    *"ab1 \n\t.,'!|<\x00\x1c\x85\xa0  　éíàÿЖ×漢😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = [corpus.prose(seed, 5 * seed) for seed in range(60)]
PAGES = [
    (page_id, f"https://example.org/{page_id}", corpus.prose(page_id % 45, 200))
    for page_id in range(60)
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer_json = corpus.get_tokenizer_path(name).read_text()
    encoder = Encoder(tokenizer_json, end_id=7)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_encodings_match()


def test_frame_has_masked_checksums_and_detects_corruption_at_any_byte():
    frame = token_records.encode_frame(b"hello")
    length, _, payload, masked_crc = struct.unpack("<QI5sI", frame)
    rotated_crc = (masked_crc - 0xA282EAD8) % 2**32
    assert (length, payload, (rotated_crc >> 17 | rotated_crc << 15) % 2**32) == (
        5,
        b"hello",
        zlib.crc32(b"hello"),
    )
    # Simulate corruption with a bit flip and a truncation at each offset.
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
            frame[: max(offset, 1)],
        ):
            with pytest.raises(OSError, match="damaged"):
                token_records.read_frame(io.BytesIO(corrupted))


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("tokens") / "with space%20")
    token_records.write_token_records(
        corpus.make_docs_df(spark, TEXTS).repartition(3), output_dir, range_bytes=15_000
    )
    return output_dir


def test_start_offsets_are_contiguous_across_files(spark, records):
    rows = sorted(token_records.read_token_records(spark, records).collect())
    assert (
        len(list(Path(records).glob("*.records")))
        == len(list(Path(records).glob("*.index")))
        > 3
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in rows
    ] == corpus.reference_token_ids(TEXTS)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_shuffled_read_returns_all_records_in_seeded_order(spark, records):
    first, same_seed, other_seed = (
        token_records.read_shuffled(spark, records, seed).collect()
        for seed in (1, 1, 2)
    )
    assert (
        first == same_seed != other_seed
        and sorted(first) == sorted(other_seed) != first
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(first)
    ] == corpus.reference_token_ids(TEXTS)


def test_token_ids_wider_than_16_bits_are_not_truncated(spark, tmp_path):
    token_records.write_token_records(
        corpus.make_docs_df(spark, [""]), str(tmp_path / "wide"), end_id=70_000
    )
    assert token_records.read_token_records(
        spark, str(tmp_path / "wide")
    ).first().ids == struct.pack("<I", 70_000)


def write_pages(spark, output_dir: Path, rows: list, num_partitions: int) -> list:
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(num_partitions)
    return sorted(
        warc.write_warc(pages, str(output_dir), max_file_bytes=6000, range_bytes=30_000)
        .drop("path")
        .collect()
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[Path, list]:
    output_dir = tmp_path_factory.mktemp("warc") / "archive"
    return output_dir, write_pages(spark, output_dir, PAGES, 2)


def test_warc_files_roll_over_by_compressed_size_and_match_manifest(archive):
    output_dir, manifest = archive
    manifest_files = {entry.file for entry in manifest}
    assert {path.name for path in output_dir.glob("[!.]*")} == {
        "manifest",
        "_COMMITTED",
        *manifest_files,
    }
    page_ids = []
    for entry in manifest:
        data = (output_dir / entry.file).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        ) and len(data) <= 6000
        lines = gzip.decompress(data).split(b"\r\n")
        file_page_ids = [
            int(line.split()[1]) for line in lines if line.startswith(b"WARC-Page-ID")
        ]
        assert lines[:2] == [b"WARC/1.1", b"WARC-Type: warcinfo"]
        assert (len(file_page_ids), file_page_ids[0], file_page_ids[-1]) == (
            entry.records,
            entry.first_page_id,
            entry.last_page_id,
        )
        page_ids += file_page_ids
    assert (
        page_ids == list(range(60))
        and len({entry.file.split("-")[1] for entry in manifest}) > 1
    )


def test_warc_output_is_independent_of_row_order_and_partitioning(
    spark, archive, tmp_path, many_small_tasks
):
    assert write_pages(spark, tmp_path / "again", PAGES[::-1], 5) == archive[1]


def test_revisit_records_restore_to_original_pages(spark, archive):
    assert (
        warc.read_warc(spark, str(archive[0])).filter("record_type = 'revisit'").count()
        == 15
    )
    assert_same_rows(warc.restore_pages(spark, str(archive[0])).collect(), PAGES)


def test_read_warc_detects_modified_payload(spark, tmp_path):
    (entry,) = write_pages(
        spark, tmp_path / "archive", [(1, "https://example.org/", "genuine")], 1
    )
    # Simulate a tampered payload.
    path = tmp_path / "archive" / entry.file
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"genuine", b"forgery")
        )
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read_warc(spark, str(tmp_path / "archive")).collect()


def test_failed_write_commits_nothing_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    def fail_midway(partition_id, batches, create_file):
        with create_file("half.bin") as file:
            file.write(b"half")
        raise OSError("lost the disk")

    df = spark.range(3).select(file_sets.sort_key("id", "id"))
    output_dir = str(tmp_path / "files")
    with pytest.raises(Exception, match="lost the disk"):
        file_sets.write_file_set(df, [], output_dir, fail_midway, "file string")
    assert not list(Path(output_dir).iterdir())
    with pytest.raises(FileNotFoundError):
        file_sets.read_manifest(spark, output_dir, "file string")
    with pytest.raises(FileExistsError):
        file_sets.write_file_set(df, [], output_dir, fail_midway, "file string")


def test_range_partitions_are_balanced_by_bytes_despite_key_skew(spark):
    df = spark.range(6000).selectExpr(
        "if(id < 4000, 5, id) AS page_id", "id", "if(id < 4000, 936, 2936) AS size"
    )
    boundaries = file_sets.compute_range_boundaries(
        df.select(file_sets.sort_key("page_id", "id"), col("size")), 1_000_000
    )
    assert (
        len(boundaries) == 9
        and 3 <= sum(boundary["id"] == 5 for boundary in boundaries) <= 4
    )
