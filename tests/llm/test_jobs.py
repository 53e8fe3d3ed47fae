"""Test each corpus job against SQL, brute force or held-out labels on regular, edge-case, blank and empty data."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.llm import brute_force, corpus
from tests.runs import Run, parametrize_runs
from wardflow.llm import jobs

EDGE_CASE_DATASETS = ("awkward_corpus", "wordless_corpus", "empty_corpus")
ALL_DATASETS = ("small_data", *EDGE_CASE_DATASETS)


def make_runs(job, datasets=ALL_DATASETS, **parameters) -> list[Run]:
    return [Run(job, dataset, parameters) for dataset in datasets]


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def assert_one_row_per_doc(run) -> None:
    assert Counter(row.doc_id for row in run.rows) == Counter(
        row[0] for row in corpus.read_rows(run.data_dir)
    )


@parametrize_runs(
    *make_runs(jobs.exact_duplicates),
    *make_runs(jobs.benchmark_contamination),
    *make_runs(jobs.archive_pages),
)
def test_job_matches_reference_sql(run):
    assert_matches_sql(run.result, run.data_dir, get_reference_sql(run.job), run.rows)


@parametrize_runs(*make_runs(jobs.shard_documents))
def test_shard_slots_are_contiguous_and_resharding_only_moves_rows_to_new_shard(run):
    contents = [
        (doc_id, (text or "").encode())
        for doc_id, text, _ in corpus.read_rows(run.data_dir)
    ]
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "key")
        for doc_id, content in contents
    ]
    assert_same_rows([row[:4] for row in run.rows], expected)
    assert run.result.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]

    shard_sizes = Counter(row.shard for row in run.rows)
    expected_slots = [
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    ]
    assert sorted(row[4:6] for row in run.rows) == expected_slots
    assert all(row.grown_shard in (row.shard, 24) for row in run.rows)
    assert len({(row.doc_id, row.shard) for row in run.rows}) == len(
        {row.doc_id for row in run.rows}
    )


@parametrize_runs(*make_runs(jobs.near_duplicates))
def test_near_duplicates_match_brute_force(run):
    fingerprints = [
        (doc_id, brute_force.simhash(text))
        for doc_id, text, _ in corpus.read_rows(run.data_dir)
    ]
    roots = brute_force.find_component_roots(
        brute_force.find_close_pairs((key for _, key in fingerprints), 3)
    )
    clusters = defaultdict(list)
    for doc_id, key in fingerprints:
        clusters[roots[key]] += [] if doc_id is None else [doc_id]
    expected = [
        (doc_id, f"{key:016x}", min(clusters[roots[key]], default=None))
        for doc_id, key in fingerprints
    ]
    assert_same_rows([row[:3] for row in run.rows], expected)


@parametrize_runs(*make_runs(jobs.export_tokens))
def test_exported_tokens_match_tokenizer_and_are_ordered_by_doc_id(run):
    documents = corpus.read_rows(run.data_dir)
    expected = [
        (
            doc_id,
            len(ids),
            zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids)),
        )
        for (doc_id, _, _), ids in zip(
            documents, corpus.reference_token_ids(text for _, text, _ in documents)
        )
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in run.rows], expected
    )

    sorted_rows = sorted(
        run.rows, key=lambda row: (row.doc_id is None, row.doc_id or 0, row.start)
    )
    assert [row.start for row in sorted_rows] == list(
        accumulate((row.n_tokens for row in sorted_rows), initial=0)
    )[:-1]


@parametrize_runs(
    *make_runs(jobs.length_buckets, max_length=512, buckets=4, token_budget=2048)
)
def test_all_tokens_are_batched_within_token_budget(run):
    documents = corpus.read_rows(run.data_dir)
    expected = [
        (doc_id, chunk_index, start, min(len(ids) - start, 512))
        for (doc_id, _, _), ids in zip(
            documents, corpus.reference_token_ids(text for _, text, _ in documents)
        )
        for chunk_index, start in enumerate(range(0, len(ids), 512))
    ]
    assert_same_rows([row[:4] for row in run.rows], expected)

    boundaries = sorted({row.padded_length for row in run.rows})
    batches = defaultdict(list)
    for row in run.rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(bound for bound in boundaries if bound >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert len(boundaries) <= 4 and sorted(batch_id for batch_id, _ in batches) == list(
        range(len(batches))
    )
    for (_, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 2048
    partial_batch_lengths = [
        length for (_, length), slots in batches.items() if len(slots) < 2048 // length
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


@parametrize_runs(Run(jobs.identify_languages, "medium_data"))
def test_language_identification_is_accurate_on_held_out_documents(run):
    labels = {doc_id: lang for doc_id, _, lang in corpus.read_rows(run.data_dir)}
    assert all(row.held_out == (get_fold(row.doc_id, 5) == 0) for row in run.rows)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in run.rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


@parametrize_runs(*make_runs(jobs.identify_languages, EDGE_CASE_DATASETS))
def test_language_is_undetermined_only_for_texts_without_letters(run):
    documents = corpus.read_rows(run.data_dir)
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text, _ in documents
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in run.rows], expected
    )
    assert all(
        row.lang_pred in ("xx", "yy", "und") and 0 <= row.score <= 1 for row in run.rows
    )


@parametrize_runs(Run(jobs.score_quality, "medium_data"))
def test_quality_predictions_match_unseen_labels(run):
    is_kept = {row.doc_id: row.kept for row in run.rows}
    confusion = Counter(
        (quality, is_kept[doc_id])
        for doc_id, quality, _ in corpus.read_rows(run.data_dir, "labels")
    )
    assert (
        confusion[1, False] <= 0.005 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


@parametrize_runs(Run(jobs.score_toxicity, "medium_data"))
def test_toxicity_meets_f1_threshold_on_held_out_documents(run):
    assert all(row.held_out == (get_fold(row.doc_id, 4) == 2) for row in run.rows)
    assert all(row.predicted == (row.score >= 0.3) for row in run.rows)
    predictions = {row.doc_id: row.predicted for row in run.rows if row.held_out}
    confusion = Counter(
        (toxic, predictions.get(doc_id))
        for doc_id, _, toxic in corpus.read_rows(run.data_dir, "labels")
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.7
    )


@parametrize_runs(
    *make_runs(jobs.score_quality, EDGE_CASE_DATASETS),
    *make_runs(jobs.score_toxicity, EDGE_CASE_DATASETS),
)
def test_edge_case_rows_are_scored_and_blank_texts_score_zero(run):
    assert_one_row_per_doc(run)
    blank_doc_ids = {
        doc_id
        for doc_id, text, _ in corpus.read_rows(run.data_dir)
        if doc_id and not (text or "").strip()
    }
    assert all(
        row.score == 0 if row.doc_id in blank_doc_ids else 0 <= row.score <= 1
        for row in run.rows
    )


@pytest.mark.parametrize("job", [jobs.archive_pages, jobs.export_tokens])
def test_export_can_be_rerun_in_same_warehouse(spark, wordless_corpus, warehouse, job):
    first, second = (
        job(spark, wordless_corpus, warehouse.root).collect() for _ in range(2)
    )
    assert first == second
