"""NumPy reference implementations of the baseline models, using training sets built in DuckDB."""

import numpy as np
import pandas as pd

from farelake.models.tasks import GENDER, PRICE
from farelake.plans import features_sql
from tests.support import run_sql


def load_price_splits(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    return _load_splits(features_sql.PRICE_TRAINING_SET, data_dir)


def load_gender_splits(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    return _load_splits(features_sql.SCALED_GENDER_FEATURES, data_dir)


def design_matrix(df: pd.DataFrame, task) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(task.inputs)]])


def fit_least_squares(train: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(design_matrix(train, PRICE), train.price)[0]


def least_squares_metrics(train: pd.DataFrame, test: pd.DataFrame) -> dict[str, float]:
    return compute_regression_metrics(
        test.price, design_matrix(test, PRICE) @ fit_least_squares(train)
    )


def compute_regression_metrics(actual, predicted) -> dict[str, float]:
    residuals = np.asarray(actual) - np.asarray(predicted)
    mse = np.mean(residuals**2)
    return {
        "rmse": np.sqrt(mse),
        "mae": np.mean(np.abs(residuals)),
        "r2": 1 - mse / np.var(actual),
    }


def fit_logistic(train: pd.DataFrame) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method.

    The objective is the log loss plus half the squared coefficients, excluding the intercept.
    """
    x = design_matrix(train, GENDER)
    penalty = np.diag([0.0] + [1.0] * len(GENDER.inputs))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - train.gender_enc) + penalty @ weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, gradient)
    return weights


def logistic_accuracy(train: pd.DataFrame, test: pd.DataFrame) -> float:
    return np.mean(
        (design_matrix(test, GENDER) @ fit_logistic(train) > 0) == test.gender_enc
    )


def majority_share(test: pd.DataFrame) -> float:
    return test.gender_enc.value_counts(normalize=True).max()


def _load_splits(query: str, data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = run_sql(query, data_dir).to_pandas()
    return df[df.side == "train"], df[df.side == "test"]
