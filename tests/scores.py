"""Helpers for evaluating model scores on the validation split."""

import numpy as np
import pandas as pd

from clipwise.plans.common_sql import SPLIT_CTES, build_query
from tests.compare import run_sql


def auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def run_sql_with_split(data_dir, sql, **tables):
    """Run ``sql`` with the ``train`` and ``val`` CTEs in scope."""
    return run_sql(data_dir, build_query(SPLIT_CTES, sql), **tables)
