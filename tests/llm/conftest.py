"""Fixtures for data directories with edge-case and empty corpus tables."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return corpus.write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), corpus.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def wordless_corpus(tmp_path_factory) -> str:
    tables = {
        "documents": [(1, None, "xx"), (2, "", "xx"), (3, " ", None)],
        "labels": [(1, 1, 1), (2, 0, 0), (3, 0, 0)],
        "benchmark": [(1, None)],
        "pages": [(None, None, None)] * 3,
    }
    return corpus.write_corpus(tmp_path_factory.mktemp("wordless-corpus"), tables)


@pytest.fixture
def many_small_tasks(spark):
    """Use many shuffle partitions and small Arrow batches so that groups span both kinds of boundary."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
