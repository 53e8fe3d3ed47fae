"""Tests that each corpus pipeline stage filters out exactly the documents it should."""

import corpus_pipeline
from tests.comparison import fetch_sql_rows
from tests.llm import brute_force, corpus
from tests.runs import Run, parametrize_runs
from wardflow.llm import jobs_sql


def read_stage_rows(run, stage: str) -> list[tuple]:
    return [
        tuple(row[:3])
        for row in run.warehouse.table(corpus_pipeline.CORPUS, stage).collect()
    ]


def ids(rows) -> list:
    return sorted((row[0] for row in rows), key=repr)


@parametrize_runs(Run(corpus_pipeline.run, "medium_data"))
def test_each_stage_matches_reference_on_previous_stage_output(run, tmp_path):
    filtered, exact_deduped, near_deduped, decontaminated, packed = (
        read_stage_rows(run, name) for name, _ in corpus_pipeline.STAGES
    )
    benchmark = corpus.read_rows(run.data_dir, "benchmark")
    assert (
        set(corpus.read_rows(run.data_dir))
        > set(filtered)
        > set(exact_deduped)
        >= set(near_deduped)
        > set(decontaminated)
    )

    dedup_reference = fetch_sql_rows(
        corpus.write_corpus(tmp_path / "good", {"documents": filtered}),
        jobs_sql.EXACT_DUPLICATES,
    )
    assert ids(exact_deduped) == ids(row for row in dedup_reference if row[3])

    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text, _ in exact_deduped
    }
    roots = brute_force.find_component_roots(
        brute_force.find_close_pairs(fingerprints.values(), 3)
    )
    assert set(ids(near_deduped)) == set(
        {
            roots[fingerprints[doc_id]]: doc_id
            for doc_id in sorted(fingerprints, reverse=True)
        }.values()
    )

    data_dir = corpus.write_corpus(
        tmp_path / "apart", {"documents": near_deduped, "benchmark": benchmark}
    )
    assert ids(decontaminated) == ids(
        row
        for row in fetch_sql_rows(data_dir, jobs_sql.BENCHMARK_CONTAMINATION)
        if not row[-1]
    )
    assert ids(decontaminated) == ids(row for row in packed if row[1] == 0)


@parametrize_runs(Run(corpus_pipeline.run, "awkward_corpus"))
def test_handles_edge_case_rows_and_preserves_colliding_columns(run):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = run.warehouse.table(corpus_pipeline.CORPUS, name)
        assert stage_df.columns == [
            *corpus.SCHEMAS["documents"],
            *corpus.COLLIDING_COLUMNS,
        ]
        assert {row[3:] for row in stage_df.collect()} == {
            tuple(corpus.COLLIDING_COLUMNS)
        }

    retained_ids = ids(read_stage_rows(run, "decontamination"))
    no_word_ids = {20, 21, 22}
    low_quality_ids = {33}
    duplicate_ids = {1, 2, 28, 30}
    near_duplicate_ids = {34}
    contaminated_ids = {31}
    assert not set(retained_ids) & (
        no_word_ids
        | low_quality_ids
        | duplicate_ids
        | near_duplicate_ids
        | contaminated_ids
    )
    assert set(retained_ids) >= {0, *range(3, 20), 27, 29, -(2**63), 2**63 - 1}
    assert (retained_ids.count(35), retained_ids.count(None)) == (1, 2)


@parametrize_runs(Run(corpus_pipeline.run, "empty_corpus"))
def test_empty_corpus_produces_no_batches(run):
    assert run.rows == [] and set(
        run.warehouse.read_report("corpus_pipeline")["rows"].values()
    ) == {0}
