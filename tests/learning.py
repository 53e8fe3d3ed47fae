"""Brute-force reference implementations of the models and their metrics, in NumPy and pandas."""

import numpy as np
import pandas as pd

from tests.comparison import connect_duckdb
from wardflow.plans import shared_sql
from wardflow.schema import INTEGER_PREDICTORS, TEXT_PREDICTORS


def load_model_ready(data_dir: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT * FROM {shared_sql.MODEL_READY} ORDER BY row_id")
        .df()
        .set_index("row_id")
    )


def load_messages(data_dir: str) -> pd.DataFrame:
    query = f"SELECT * REPLACE ({shared_sql.NORMALIZED_TEXT_COLUMNS}) FROM {shared_sql.DEDUPED_MESSAGES} ORDER BY message_id"
    return connect_duckdb(data_dir).sql(query).df().set_index("message_id")


def filled(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Return the predictors of ``df``, imputing nulls with the medians and modes of ``train_df``."""
    numeric_cols = list(INTEGER_PREDICTORS)
    text_cols = list(TEXT_PREDICTORS)
    medians = train_df[numeric_cols].astype(float).median().fillna(0)
    modes = train_df[text_cols].mode().iloc[0].dropna()
    return (
        df[numeric_cols].astype(float).fillna(medians).join(df[text_cols].fillna(modes))
    )


def build_design_matrix(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Build a matrix with one column per (predictor, category) in ``train_df`` and the intercept last."""
    imputed_df = filled(df, train_df)
    columns = {(name, ""): imputed_df[name] for name in INTEGER_PREDICTORS}
    for name in TEXT_PREDICTORS:
        columns |= {
            (name, category): imputed_df[name] == category
            for category in train_df[name].dropna().unique()
        }
    return pd.DataFrame(columns | {("intercept", ""): 1.0}).astype(float)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logistic_objective(x: np.ndarray, y: np.ndarray, coefficients: np.ndarray) -> float:
    margins = x @ coefficients
    return (
        np.sum(np.logaddexp(0, margins) - y * margins)
        + np.sum(coefficients[:-1] ** 2) / 2
    )


def fit_reference_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the coefficients that minimize :func:`logistic_objective`, using Newton's method."""
    penalty = np.append(np.ones(x.shape[1] - 1), 0)
    coefficients = np.zeros(x.shape[1])
    for _ in range(15):
        p = sigmoid(x @ coefficients)
        hessian = (x.T * (p * (1 - p))) @ x + np.diag(penalty)
        coefficients -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * coefficients)
    return coefficients


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1
    ) / 2


def prior_inpatient_baseline_auc(encounters: pd.DataFrame) -> float:
    """Return the baseline AUC from ranking by ``number_inpatient`` alone."""
    return pairwise_auc(encounters.readmit_30d, encounters.number_inpatient.fillna(0))


def all_positive_baseline_f1(encounters: pd.DataFrame) -> float:
    """Return the F1 of always predicting positive, the best a constant score can achieve."""
    return 2 * encounters.readmit_30d.mean() / (1 + encounters.readmit_30d.mean())
