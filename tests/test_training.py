"""Tests for trained models: brute-force comparisons, invariants and holdout performance."""

import numpy as np
import pytest

from tests import learning
from tests.comparison import connect_duckdb
from tests.runs import Run, parametrize_runs
from wardflow.streaming import ingest


def to_pandas_by_row_id(scores_df):
    return scores_df.toPandas().set_index("row_id").sort_index()


@parametrize_runs(Run(ingest.stream_risk_scoring, "medium_data"))
def test_streaming_scores_beat_prior_inpatient_baseline_auc(run):
    messages = learning.load_messages(run.data_dir).dropna(subset="readmitted")
    messages["readmit_30d"] = (messages.readmitted == "<30").astype(int)
    scores = run.result.toPandas().set_index("message_id").score[messages.index]
    assert (
        learning.pairwise_auc(messages.readmit_30d, scores)
        > learning.prior_inpatient_baseline_auc(messages)
        > 0.5
    )
