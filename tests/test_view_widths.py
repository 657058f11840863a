"""Tests that view events keep only the columns still needed at each of a model's lookup joins."""

import re

from clipwise.plans import models


def test_event_time_and_used_join_keys_are_pruned_before_shuffles(
    spark, odd_dir, without_broadcasts, capsys
):
    models.skip_prediction(spark, odd_dir).explain("formatted")
    exchange_inputs = re.findall(
        r"\d\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    shuffles = [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
    by_user, by_video = sorted(
        (s for s in shuffles if {"label", "tastes_lift"} <= s),
        key=lambda s: "users_lift" in s,
    )
    pruned_columns = {
        "event_time",
        "video_category",
        "users_history",
        "videos_history",
        "tastes_history",
        "quality_score",
    }
    assert not by_user & pruned_columns and not by_video & {"user_id", *pruned_columns}
