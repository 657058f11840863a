"""Tests that scoring joins a single lift value per history rather than the values for all folds."""

import re

from clipwise.plans import models


def test_scoring_does_not_shuffle_full_history_columns(
    spark, odd_dir, without_broadcasts, capsys
):
    models.like_prediction(spark, odd_dir).explain("formatted")
    shuffles = re.findall(
        r"\d\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffles and not any("_history#" in columns for columns in shuffles)
