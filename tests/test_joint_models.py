"""Tests that jointly trained objectives share shuffles and match separately trained models."""

import pytest

from clipwise.operators import joins
from clipwise.operators.engagement_model import OBJECTIVES
from clipwise.plans import models
from clipwise.sources.raw import RawData
from tests.compare import assert_same_rows
from tests.shuffles import measure_shuffle
from tests.tables import make_edge_case_rows, write_tables


def test_validation_report_shuffles_views_once_for_all_models(
    spark, sample_dir, without_broadcasts
):
    _, _, single_shuffled_rows = measure_shuffle(
        spark, lambda: models.like_prediction(spark, sample_dir).toArrow()
    )
    report, _, joint_shuffled_rows = measure_shuffle(
        spark, lambda: models.model_validation_report(spark, sample_dir).collect()
    )
    assert [row.objective for row in report] == list(
        OBJECTIVES
    ) and joint_shuffled_rows < 2 * single_shuffled_rows


def test_joint_training_matches_separate_training_with_null_labels(spark, tmp_path):
    rows = make_edge_case_rows()
    for row in rows["interactions"]:
        minute = row["event_time"].minute
        row |= (
            {"liked": None}
            if minute % 3 == 0
            else {"skipped": None} if minute % 3 == 1 else {}
        )
    raw_dir = write_tables(tmp_path / "raw", **rows)
    joint_predictions = models.train_and_validate(
        spark, raw_dir, f"{tmp_path}/all", list(OBJECTIVES)
    ).toArrow()
    for objective in OBJECTIVES:
        expected = models.train_and_validate(
            spark, raw_dir, f"{tmp_path}/{objective}", objective
        ).toArrow()
        actual = joint_predictions.select(
            [
                "interaction_id",
                "chunk_no",
                f"label_{objective}",
                f"prediction_{objective}",
            ]
        )
        assert_same_rows(actual.rename_columns(expected.column_names), expected)


@pytest.mark.parametrize(
    ("most_bytes", "join"), [(joins.MAX_BROADCAST_BYTES, "broadcast"), (1, "merge")]
)
def test_training_broadcasts_profiles_based_on_in_memory_size(
    spark, odd_dir, tmp_path, monkeypatch, most_bytes, join
):
    raw_data, hints = RawData(spark, odd_dir), []
    dataframe_cls = type(raw_data["interactions"])
    original_hint = dataframe_cls.hint
    monkeypatch.setattr(
        dataframe_cls,
        "hint",
        lambda df, name: hints.append(name) or original_hint(df, name),
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", most_bytes)
    models.train_model(raw_data, raw_data["interactions"], "like", str(tmp_path))
    assert hints == [join] * 3
