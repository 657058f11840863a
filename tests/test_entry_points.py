"""Tests for the CLI, configuration files and the online store export."""

import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clipwise.cli import main
from clipwise.plans import candidates_sql, online
from clipwise.settings import Settings
from clipwise.sources.key_value import write_records
from clipwise.sources.store import Store
from tests.compare import run_sql
from tests.tables import timestamp_at, make_arrow_table, view

CONFIG_DIR = Path(__file__).parent.parent / "configs"


def test_config_files_override_only_specified_settings():
    full, small = (
        Settings.from_toml((CONFIG_DIR / f"{name}.toml").read_text())
        for name in ("full", "small")
    )
    assert (full.index.kind, full.retrieval.list_size("vector")) == ("clustered", 300)
    assert (small.index.kind, small.retrieval.list_size("content")) == ("exact", 20)
    assert full.features == small.features == Settings().features


@pytest.mark.parametrize(
    "text", ["[indexes]", "[index]\nkind = 'tree'", "[features]\nuser_dim = 7"]
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


def test_cli_builds_candidates_from_raw_data(spark, odd_dir, tmp_path):
    raw_dir, features_dir, index_dir, output_dir = (
        str(tmp_path / name) for name in ("raw", "features", "index", "output")
    )
    main(["publish", odd_dir, raw_dir])
    main(["features", raw_dir, features_dir, "--user-dim", "16", "--no-training-sets"])
    main(["index", features_dir, index_dir, "--kind", "clustered", "--n-cells", "4"])
    main(
        [
            "candidates",
            odd_dir,
            index_dir,
            output_dir,
            "--n-candidates",
            "10",
            "--weights",
            "0,0.5,0,0",
            "--kind",
            "exact",
        ]
    )
    candidates_df = Store(spark, output_dir).read("candidates")
    assert {row.score for row in candidates_df.collect()} == {
        2.5,
        2.0,
        1.5,
        1.0,
        0.5,
        None,
    }
    assert candidates_df.select("rank_no", "video_id").distinct().count() == 10


def test_cli_exports_refreshed_candidates_as_online_records(spark, odd_dir, tmp_path):
    main(
        [
            "--config",
            str(CONFIG_DIR / "small.toml"),
            "refresh",
            odd_dir,
            f"{tmp_path}/lists",
        ]
    )
    main(
        [
            "export",
            f"{tmp_path}/lists/features",
            f"{tmp_path}/lists",
            f"{tmp_path}/online",
        ]
    )
    counts_df = (
        Store(spark, f"{tmp_path}/online").read("records").groupBy("kind").count()
    )
    assert dict(counts_df.collect()) == {"user": 40, "video": 110, "candidates": 40}


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("append {raw} {out} --max-chunks 1 --reset", "user_arrivals"),
        ("import {raw} {out}", "relevance_categories"),
        ("quarantine {raw} {out}", "quarantined"),
        ("sessionize {raw} {out}", "views"),
        ("merge-catalog {raw} {out}", "videos"),
        ("merge-statistics {raw} {out}", "video_statistics"),
        (
            "video-index {raw} {out} --kind clustered; video-index {raw} {out} --update",
            "videos",
        ),
        ("video-index {raw} {out}/index; search {raw} {out}/index {out} -k 3", "hits"),
        ("train {raw} {out} skip", "weights"),
        ("train-factors {raw} {out}", "user_vectors"),
        ("rank {raw} {out}/model {out}", "ranked"),
        ("related {raw} {out}", "related_videos"),
        ("default-lists {raw} {out}", "default_lists"),
        (
            "features {raw} {out}/saved --no-training-sets; arrival-features {raw} {out}/saved {out}",
            "video_features",
        ),
        ("assign {raw} {out} first second --treatment-share 0.1", "assignments"),
        ("query {raw} popular_videos --output {out}", "popular_videos"),
    ],
)
def test_cli_commands_write_output_tables(spark, odd_dir, tmp_path, command, written):
    for command_line in command.format(raw=odd_dir, out=tmp_path).split(";"):
        main(command_line.split())
    assert not Store(spark, str(tmp_path)).read(written).isEmpty()


def test_cli_runs_streaming_job(spark, tmp_path):
    (tmp_path / "interactions").mkdir()
    pq.write_table(
        make_arrow_table("interactions", [view(1), view(2, 61)]),
        tmp_path / "interactions" / "first.parquet",
    )
    main(["stream", str(tmp_path), f"{tmp_path}/output", "hourly-metrics"])
    assert Store(spark, f"{tmp_path}/output").read("hours").count() == 2


def test_stream_resumes_after_compaction(spark, tmp_path):
    (tmp_path / "served_lists").mkdir()
    for run in range(3):
        served_lists = [
            {"list_id": list_id, "served_at": timestamp_at(0), "status_code": 200}
            for list_id in (0, run)
        ]
        pq.write_table(
            make_arrow_table("served_lists", served_lists),
            tmp_path / "served_lists" / f"{run}.parquet",
        )
        main(["stream", str(tmp_path), f"{tmp_path}/output", "serving-alerts"])
        main(["compact", f"{tmp_path}/output", "hours", "seen"])
    assert Store(spark, f"{tmp_path}/output").read("hours").select(
        "n_requests"
    ).collect() == [(3,)]


def test_online_export_writes_all_records_with_ttl(
    spark, odd_dir, tmp_path, monkeypatch
):
    class FakeRedisClient:
        """Fake key-value client that writes each executed pipeline to a file."""

        def pipeline(self, transaction):
            self.calls = {}
            return self

        def set(self, key, value, ex):
            self.calls[key] = (json.loads(value), ex)

        def execute(self):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(self.calls))

        def close(self):
            pass

    monkeypatch.setattr(online, "redis_at", {"redis://made-up": FakeRedisClient}.get)
    spark.conf.set(online.STORE_URL_CONFIG_KEY, "redis://made-up")
    try:
        records_df = online.online_store_export(spark, odd_dir)
    finally:
        spark.conf.unset(online.STORE_URL_CONFIG_KEY)
    stored = {
        key: call
        for path in tmp_path.iterdir()
        for key, call in json.loads(path.read_text()).items()
    }
    assert (
        write_records(records_df, FakeRedisClient, max_connections=3)
        == len(stored)
        == 40 + 110 + 40
    )
    assert {ttl for _, ttl in stored.values()} == {3600}
    assert len(stored["user:u0"][0]["user_embedding"]) == 128
    assert len(stored["video:v0"][0]["video_embedding_processed"]) == 768
    for row in run_sql(odd_dir, candidates_sql.DEFAULT_LISTS).to_pylist():
        assert stored[f"candidates:{row.pop('user_id')}"][0] == row
