"""Tests that posting-list tag matching is exact for any sharding and compares few videos."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwise.operators import tag_match
from clipwise.operators.posting_lists import search_shard
from clipwise.plans import candidates_sql
from clipwise.session import create_local_df
from clipwise.sources import task_files
from clipwise.sources.raw import RawData
from tests.compare import assert_same_rows, run_sql
from tests.shuffles import measure_shuffle

TAG_SETS = st.lists(st.sets(st.integers(1, 9), min_size=1), min_size=1, max_size=40)


class FakeAccumulator(list):
    add = list.append


def _scan_posting_lists(users, videos, k, threshold=(0, ""), compared=None):
    """Search a single shard holding all posting lists of ``videos`` for ``users``. Both are lists of tag sets."""
    tag_lists = list(map(sorted, videos))
    indexed_tags = set().union(*videos)
    shard = pa.table(
        {
            "video_id": [f"v{i}" for i in range(len(videos))],
            "listed": tag_lists,
            "tags": tag_lists,
        }
    )
    rows = [
        (f"u{i}", tag, *threshold)
        for i, tags in enumerate(users)
        for tag in tags & indexed_tags
    ]
    queries = pa.table(
        list(zip(*rows, strict=True)), names=["user_id", "tag", "floor", "floor_id"]
    )
    return sorted(
        zip(
            *search_shard(queries, shard, k, compared).to_pydict().values(), strict=True
        )
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    TAG_SETS,
    TAG_SETS,
    st.integers(1, 6),
    st.sampled_from([(0, ""), (1, "v2"), (3, "v15"), (3, "v19x"), (12, "a")]),
)
def test_posting_list_search_matches_brute_force(users, videos, k, threshold):
    users, expected = [videos[0], *users], []
    for i, liked_tags in enumerate(users):
        top_k = sorted(
            (-len(liked_tags & tags), f"v{video}") for video, tags in enumerate(videos)
        )[:k]
        expected += [
            (f"u{i}", video, -neg_score)
            for neg_score, video in top_k
            if (neg_score, video) < (-threshold[0], threshold[1])
        ]
    assert _scan_posting_lists(users, videos, k, threshold) == sorted(expected)


def test_fraction_of_videos_compared_decreases_with_catalog_size():
    rng, fractions = random.Random(0), []

    def sample_tag_sets(count, size):
        return [
            set(
                rng.choices(range(300), [1 / (300 - tag) for tag in range(300)], k=size)
            )
            for _ in range(count)
        ]

    for n_videos in (500, 10_000):
        _scan_posting_lists(
            sample_tag_sets(50, 25),
            sample_tag_sets(n_videos, 6),
            10,
            compared=(compared := FakeAccumulator()),
        )
        fractions.append(sum(compared) / (50 * n_videos))
    assert fractions[1] < fractions[0] / 2


def test_prunes_posting_list_segments_that_cannot_beat_kth_match(spark):
    segments = [(0, 1, 3, "v5"), (1, 1, 2, "v1"), (2, 2, 9, "v5"), (3, 3, 9, "v1")]
    segments_df = create_local_df(
        spark, segments, "shard int, tag int, most_room int, first_id string"
    )
    user_tags = create_local_df(
        spark,
        [(user, tag) for user in "PQRS" for tag in (1, 2, 3)],
        "user_id string, tag int",
    )
    top_matches = [("P", "v0", 3, 1), ("Q", "v0", 2, 1), ("R", "v3", 2, 1)]
    top_matches = create_local_df(
        spark,
        top_matches,
        "user_id string, video_id string, n_shared_tags int, rank_no int",
    )
    user_shards = (
        tag_match.visits(user_tags, segments_df, top_matches, k=1)
        .groupBy("user_id")
        .agg({"shard": "collect_set"})
        .collect()
    )
    assert {user: set(shards) for user, shards in user_shards} == {
        "Q": {0},
        "R": {0, 1},
        "S": {0, 1, 2, 3},
    }


@pytest.mark.parametrize("k", [9, 100])
def test_results_are_independent_of_shard_and_tile_size(spark, odd_dir, monkeypatch, k):
    monkeypatch.setattr(tag_match, "SHARD_ENTRIES", 16)
    monkeypatch.setattr(tag_match, "TILE_ROWS", 200)
    monkeypatch.setattr(tag_match, "_RANKED_TAGS", 4)
    data = RawData(spark, odd_dir)
    actual = tag_match.find_top_tag_matches(
        data["users"], data["interactions"], data["videos"], k
    )
    assert_same_rows(
        actual.toArrow(),
        run_sql(odd_dir, f"FROM ({candidates_sql.TAG_MATCHES}) WHERE rank_no <= {k}"),
    )


def test_shuffled_rows_per_user_do_not_scale_with_shard_count(spark, monkeypatch):
    rng = random.Random(1)
    video_rows = [
        (f"v{video}", list(map(str, rng.sample(range(60), 5)))) for video in range(100)
    ]
    videos = create_local_df(spark, video_rows, "video_id string, tags array<string>")
    like_rows = [
        (f"u{user}", video, True)
        for user in range(300)
        for video, _ in rng.sample(video_rows, 4)
    ]
    likes = create_local_df(
        spark, like_rows, "user_id string, video_id string, liked boolean"
    )

    def collect_matches():
        return sorted(
            tag_match.find_top_tag_matches(
                likes.select("user_id").distinct(), likes, videos, 20
            ).collect()
        )

    expected, _, single_shard_rows = measure_shuffle(spark, collect_matches)
    monkeypatch.setattr(tag_match, "SHARD_ENTRIES", 40)
    actual, _, multi_shard_rows = measure_shuffle(spark, collect_matches)
    assert actual == expected and multi_shard_rows < 1.5 * single_shard_rows
    monkeypatch.setattr(task_files, "_SEEKABLE_SCHEMES", ())
    assert collect_matches() == expected


def test_match_list_unique_to_one_user_is_not_shuffled(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(tag_match, "SHARD_ENTRIES", 150)
    videos = spark.range(200).selectExpr(
        "'v' || id AS video_id", "array('common', string(id)) AS tags"
    )
    likes = spark.range(210).selectExpr(
        "'u' || id AS user_id", "'v' || (id % 200) AS video_id", "true AS liked"
    )
    n_matches, _, n_shuffled = measure_shuffle(
        spark, lambda: tag_match.find_top_tag_matches(likes, likes, videos, 100).count()
    )
    assert n_matches == 210 * 100 and n_shuffled < n_matches / 2


@pytest.mark.parametrize("shard_entries", [2, 100])
def test_shared_match_lists_handle_null_ids_duplicates_and_no_likes(
    spark, without_broadcasts, monkeypatch, shard_entries
):
    monkeypatch.setattr(tag_match, "SHARD_ENTRIES", shard_entries)
    video_rows = [
        ("v1", ["a", "b", "b"]),
        ("v2", ["a", None, ""]),
        ("", ["c"]),
        ("v4", None),
        (None, ["a", "c"]),
    ]
    videos = create_local_df(spark, video_rows, "video_id string, tags array<string>")
    users = create_local_df(
        spark, [(user,) for user in [*"PPQQRST", None]], "user_id string"
    )
    like_rows = [
        ("P", "v1"),
        ("P", "v1"),
        ("Q", "v1"),
        ("Q", "v2"),
        ("R", "v1"),
        ("S", ""),
    ]
    like_rows += [("T", "v4"), ("T", None), (None, "v1"), ("unknown", "v1")]
    likes = create_local_df(
        spark,
        [(*like, True) for like in like_rows],
        "user_id string, video_id string, liked boolean",
    )
    expected = [
        (user, *match) for user in "PQR" for match in [(1, "v1", 2), (2, "v2", 1)]
    ] + [("S", 1, "", 1)]
    assert (
        sorted(tag_match.find_top_tag_matches(users, likes, videos, 3).collect())
        == expected
    )
    assert tag_match.find_top_tag_matches(users, likes.limit(0), videos, 3).isEmpty()


def test_compares_few_videos_on_sample_data(spark, large_dir):
    data = RawData(spark, large_dir)
    compared = spark.sparkContext.accumulator(0)
    actual = tag_match.find_top_tag_matches(
        data["users"], data["interactions"], data["videos"], 100, compared
    ).toArrow()
    assert_same_rows(actual, run_sql(large_dir, candidates_sql.TAG_MATCHES))
    assert (
        len(actual) / 2
        < compared.value
        < 0.2 * len(actual["user_id"].unique()) * data["videos"].count()
    )
