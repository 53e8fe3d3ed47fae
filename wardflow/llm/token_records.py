"""Length-delimited binary records of tokenized documents, with an offset index for random access.

A ``.records`` file is a sequence of frames, with all numbers little-endian::

    uint64 length | uint32 masked checksum of the length | payload | uint32 masked checksum of the payload

Each checksum is a CRC-32, masked by a rotation and an offset so that it stays effective on data that itself contains
checksums. The payload is one document::

    int64 doc_id | uint8 1 if the document has an id | uint8 bytes per token id, 2 or 4 | the token ids

The sidecar ``.index`` file has one fixed-size entry per frame: its offset and its length in bytes.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, xxhash64

from wardflow.llm import file_sets
from wardflow.llm.batches import iter_text_slices
from wardflow.llm.file_sets import FileFactory, open_file
from wardflow.llm.rows import sanitize_text
from wardflow.llm.tokenizing import END_ID, Encoder, broadcast_tokenizer
from wardflow.operators.ranking import with_running_totals
from wardflow.session import materialize

MANIFEST_SCHEMA = "file string, bytes bigint, records bigint, tokens bigint"

# Token ids are returned packed, as little-endian unsigned 32-bit integers: ``np.frombuffer(ids, "<u4")``.
SEQUENCE_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"

# The conventional offset that record formats add to a rotated checksum.
MASK_DELTA = 0xA282EAD8

_LENGTH = "<Q"
_CHECKSUM = "<I"
_DOCUMENT = "<q?B"
_INDEX_ENTRY = "<QQ"


def write_token_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    range_bytes: int = file_sets.RANGE_BYTES,
) -> DataFrame:
    """Write one record per row of ``docs`` to a new ``output_dir``, sorted by ``doc_id``, and return the manifest.

    Each record holds the token ids of the full text followed by ``end_id``. Rows with the same id are written
    consecutively in a deterministic order, and null ids sort last. A null or empty text is encoded as just ``end_id``.
    Each file covers about ``range_bytes`` of text. Other columns are ignored, and empty input commits a directory with
    no records.
    """
    keyed_df = docs.select(
        file_sets.sort_key("doc_id", "text"), "doc_id", sanitize_text().alias("text")
    )
    sizes_df = materialize(
        keyed_df.select("sort_key", octet_length("text").alias("size"))
    )
    write_range = partial(
        _write_range,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id=end_id,
    )
    boundaries = file_sets.compute_range_boundaries(sizes_df, range_bytes)
    return file_sets.write_file_set(
        keyed_df, boundaries, output_dir, write_range, MANIFEST_SCHEMA
    )


def read_token_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all records, adding ``start``, the token count of all preceding records. Corrupt data raises an error."""
    files_df = with_running_totals(
        file_sets.read_manifest(spark, input_dir, MANIFEST_SCHEMA),
        [],
        ["file"],
        ["tokens"],
    )
    return file_sets.read_files(
        files_df, _scan_file, f"{SEQUENCE_SCHEMA}, start bigint"
    )


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the location of each record: its global ``record_no``, and its ``path``, ``offset`` and ``length``."""
    files_df = with_running_totals(
        file_sets.read_manifest(spark, input_dir, MANIFEST_SCHEMA),
        [],
        ["file"],
        ["records"],
    )
    return file_sets.read_files(
        files_df,
        _scan_index,
        "record_no bigint, path string, offset bigint, length bigint",
    )


def fetch_records(index_entries: DataFrame) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows, in the same order, without a full scan."""
    return file_sets.flat_map_batches(
        index_entries, _fetch_indexed_records, f"record_no bigint, {SEQUENCE_SCHEMA}"
    )


def read_shuffled(spark: SparkSession, input_dir: str, seed: int) -> DataFrame:
    """Read each record once, in an order determined by ``seed``. Only the index is sorted, not the token data."""
    index_df = materialize(read_index(spark, input_dir))
    return fetch_records(
        index_df.orderBy(xxhash64(lit(seed), "record_no"), "record_no")
    )


def encode_frame(payload: bytes) -> bytes:
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO) -> bytes | None:
    """Return the next frame's payload, or None at EOF. The length's checksum is verified before the length is used."""
    length = stream.read(struct.calcsize(_LENGTH))
    if not length:
        return None
    if stream.read(struct.calcsize(_CHECKSUM)) != _masked_checksum(length):
        raise OSError("The length of a record is damaged")
    payload = stream.read(*struct.unpack(_LENGTH, length))
    if stream.read(struct.calcsize(_CHECKSUM)) != _masked_checksum(payload):
        raise OSError("The payload of a record is damaged")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((checksum >> 15 | checksum << 17) + MASK_DELTA) % 2**32
    )


def _index_name(records_name: str) -> str:
    return f"{records_name.removesuffix('.records')}.index"


def _write_range(
    number: int,
    batches: Iterator[pa.RecordBatch],
    create: FileFactory,
    tokenizer: Broadcast,
    end_id: int,
) -> Iterator[dict]:
    encoder = Encoder(tokenizer.value, end_id)
    bytes_per_id = 2 if encoder.largest_id < 2**16 else 4
    file_name = f"tokens-{number:05d}.records"
    bytes_written = num_records = num_tokens = 0
    with create(file_name) as records_file, create(
        _index_name(file_name)
    ) as index_file:
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            sequences = encoder.encode(docs["text"])
            ids = sequences.values.to_numpy().astype(f"<u{bytes_per_id}")
            for doc_id, (start, stop) in zip(
                docs["doc_id"].to_pylist(), pairwise(sequences.offsets.to_pylist())
            ):
                header = struct.pack(
                    _DOCUMENT, doc_id or 0, doc_id is not None, bytes_per_id
                )
                frame = encode_frame(header + ids[start:stop].tobytes())
                index_file.write(struct.pack(_INDEX_ENTRY, bytes_written, len(frame)))
                bytes_written += records_file.write(frame)
            num_records += len(docs)
            num_tokens += len(ids)
    yield {
        "file": file_name,
        "bytes": bytes_written,
        "records": num_records,
        "tokens": num_tokens,
    }


def _decode_sequence(payload: bytes) -> dict:
    doc_id, has_id, bytes_per_id = struct.unpack_from(_DOCUMENT, payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=struct.calcsize(_DOCUMENT))
    return {
        "doc_id": doc_id if has_id else None,
        "n_tokens": len(ids),
        "ids": ids.astype("<u4").tobytes(),
    }


def _scan_file(entry: dict) -> Iterator[dict]:
    num_tokens = 0
    with io.BufferedReader(open_file(entry["path"]), 1024 * 1024) as stream:
        for sequence in map(_decode_sequence, iter(partial(read_frame, stream), None)):
            yield sequence | {"start": entry["tokens_before"] + num_tokens}
            num_tokens += sequence["n_tokens"]
    if num_tokens != entry["tokens"]:
        raise OSError(
            f"{entry['file']} holds {num_tokens} token ids instead of {entry['tokens']}"
        )


def _scan_index(entry: dict) -> Iterator[dict]:
    with io.BufferedReader(open_file(_index_name(entry["path"]))) as stream:
        for record_no in range(
            entry["records_before"], entry["records_before"] + entry["records"]
        ):
            offset, length = struct.unpack(
                _INDEX_ENTRY, stream.read(struct.calcsize(_INDEX_ENTRY))
            )
            yield {
                "record_no": record_no,
                "path": entry["path"],
                "offset": offset,
                "length": length,
            }


def _fetch_indexed_records(index_entries: list[dict]) -> Iterator[dict]:
    for path, entries in groupby(index_entries, itemgetter("path")):
        with open_file(path) as file:
            for entry in entries:
                payload = read_frame(
                    io.BytesIO(file.read_at(entry["length"], entry["offset"]))
                )
                if payload is None:
                    raise OSError(f"{path} ends before record {entry['record_no']}")
                yield _decode_sequence(payload) | {"record_no": entry["record_no"]}
