"""Tests that a recall sweep does not checkpoint a copy of the index vectors."""

from clipwise.plans import similarity


def test_sweep_checkpoints_cell_assignments_without_vectors(
    spark, odd_dir, monkeypatch
):
    df_class = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    max_probe_row = max(similarity.index_recall_sweep(spark, odd_dir).collect())
    assert (max_probe_row.recall, max_probe_row.scanned_share) == (1.0, 1.0)
    assert "cell_no" in checkpointed_columns and "vector" not in checkpointed_columns
