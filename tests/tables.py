"""Builders for small test tables. All data is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clipwise.sources.schemas import SCHEMAS

START_TIME = datetime(2025, 3, 3)

INTERESTS = [
    "cats",
    "Cats",
    "cats ",
    "",
    None,
    "折り紙",
    "a.b`c",
    "it's",
    *(f"hobby{n}" for n in range(14)),
]
CATEGORIES = [
    "animals",
    "entertainment",
    "food",
    "Food",
    "",
    None,
    "(none)",
    "théâtre",
    "unwatched",
]
TAGS = [
    "the",
    "x",
    "Loop",
    "#loop",
    "day 1 of 30",
    "ÉCLAIR",
    "кошки",
    "kite🎈day",
    "",
    None,
    "part_2",
    "y" * 5000,
]
TAGS += [f"tag{n}" for n in range(130)]


def make_arrow_table(name, rows) -> pa.Table:
    """Build an Arrow table from dict rows using the schema of input table ``name``. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder, **tables) -> str:
    folder.mkdir(exist_ok=True, parents=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def timestamp_at(minutes) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def view(number, minutes=0, **columns) -> dict:
    """Build an interaction row with its non-nullable columns populated."""
    return {
        "interaction_id": f"i{number}",
        "event_time": timestamp_at(minutes),
        "chunk_no": 0,
        **columns,
    }


def make_edge_case_rows(seed=7) -> dict[str, list[dict]]:
    """Generate rows for every input table, with nulls, duplicates, unknown ids, boundary values, and hot user and video keys."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_list(values, max_size):
        return maybe_null(rng.choices(values, k=rng.randint(0, max_size)))

    def random_id(prefix, count):
        return maybe_null(
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count + 3)}"
        )

    def random_timestamp():
        # Use quarter hours around midnight and around 02:30, which falls in the DST gap on one of the days.
        day = rng.randrange(12)
        minute = rng.choice([-30, -15, 0, 15, 30, 150, 165, 195]) + rng.choice(
            [0, 0, 1e-6]
        )
        return timestamp_at(day * 1440 + minute)

    def generate_vectors(dim):
        base = [rng.gauss(0, 1) for _ in range(dim)]
        edge_cases = [
            base,
            None,
            [],
            base[:9],
            base + [1.0],
            [0.0] * dim,
            base,
            [2 * x for x in base],
        ]
        for i in cycle(range(30)):
            yield (
                edge_cases[i]
                if i < len(edge_cases)
                else [rng.gauss(0, 1) for _ in range(dim)]
            )

    user_vectors = generate_vectors(128)
    video_vectors = generate_vectors(768)
    ages = cycle([None, -1, 0, 1, 18, 19, 25, 26, 35, 36, 50, 51, 100, 101])

    def make_user(i):
        return {
            "user_id": f"u{i}",
            "age": next(ages),
            "interests": random_list(INTERESTS, 5),
            "activity_level": rng.choice(
                ["low", "medium", "high", "very_high", "High", " low", None]
            ),
            "registration_date": maybe_null(random_timestamp()),
            "initial_embedding": next(user_vectors),
        }

    def make_video(i, categories=CATEGORIES):
        category = rng.choice(categories)
        return {
            "video_id": f"v{i}",
            "category": category,
            "duration": maybe_null(rng.choice([0, 15, 30, 600])),
            "tags": random_list(TAGS[:12] * 5 + TAGS, 9),
            "engagement_score": maybe_null(rng.random()),
            "quality_score": maybe_null(0.1),
            "upload_date": maybe_null(random_timestamp()),
            "view_count": (
                0
                if category == "unwatched"
                else maybe_null(rng.choice([-1, 0, 4, 100, 100, 2**33]))
            ),
            "video_embedding": next(video_vectors),
        }

    def make_engagement_fields():
        return {
            "user_id": random_id("u", 40),
            "video_id": random_id("v", 110),
            "watch_time_ratio": maybe_null(
                rng.choice([-1.0, 0.0, 0.29, 0.3, 0.57, 1.0, 1.5])
            ),
            "liked": maybe_null(rng.random() < 0.4),
            "shared": maybe_null(rng.random() < 0.1),
        }

    def make_interaction(i):
        event_time = random_timestamp()
        return make_engagement_fields() | {
            "interaction_id": f"i'{i}",
            "session_id": maybe_null(rng.choice(["", *(f"s{n}" for n in range(60))])),
            "event_time": event_time,
            "watch_time": maybe_null(rng.randrange(60)),
            "skipped": maybe_null(rng.random() < 0.3),
            "position_in_session": maybe_null(rng.randrange(30)),
            "video_duration": maybe_null(30),
            "video_category": rng.choice(CATEGORIES),
            "chunk_no": 2 * ((event_time - START_TIME).days + rng.choice([1, 1, 1, 3])),
        }

    def make_served_list(list_id):
        entries = [
            {
                "video_id": random_id("v", 110),
                "score": maybe_null(rng.randint(-1, 11) / 10),
            }
            for _ in range(40)
        ]
        return {
            "list_id": list_id,
            "user_id": random_id("u", 40),
            "served_at": random_timestamp(),
            "model_name": rng.choice(["alpha", "Alpha"]) if list_id else "silent",
            "entries": random_list([*entries, None], 30) if list_id else None,
            "latency_ms": maybe_null(rng.choice([20.0, 50.0, 100.0, 100.5])),
            "status_code": rng.choice([200, 200, 200, 429, 500, 503]),
        }

    def make_arrivals(make_row, count):
        return [
            make_row(rng.randrange(count - 9, count + 9))
            | {"arrival_id": n, "chunk_no": n * 7 % 5}
            for n in range(40)
        ]

    def make_exposure(experiment, arms):
        return {
            "user_id": f"u{rng.randrange(45)}",
            "experiment": experiment,
            "arm": rng.choice(arms),
        }

    def with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(all_rows, len(all_rows))

    interactions = [make_interaction(i) for i in range(1200)]
    redelivered = [make_interaction(i) | {"chunk_no": 40} for i in range(30)]
    row_near_split = sorted(interactions, key=lambda row: row["event_time"])[1020]
    experiments = {
        "both": ["control", "treatment", None, "Control"],
        "one_arm": ["control"],
        "no_arm": [None],
    }
    return {
        "users": [make_user(i) for i in range(40)],
        "videos": [make_video(i) for i in range(110)],
        "interactions": with_duplicates(
            interactions + redelivered + [row_near_split] * 300
        ),
        "playbacks": with_duplicates(
            [
                make_engagement_fields()
                | {"playback_id": n, "played_at": maybe_null(random_timestamp())}
                for n in range(500)
            ]
        ),
        "user_arrivals": with_duplicates(make_arrivals(make_user, 40)),
        "video_arrivals": with_duplicates(
            make_arrivals(lambda i: make_video(i, [*CATEGORIES, "aaa new"]), 110)
        ),
        "candidate_requests": [
            {
                "request_id": n,
                "user_id": random_id("u", 40),
                "with_history": maybe_null(n % 3 > 0),
                "query_embedding": query,
            }
            for n, query in zip(range(30), generate_vectors(768), strict=False)
        ],
        "served_lists": with_duplicates([make_served_list(i) for i in range(200)]),
        "exposures": with_duplicates(
            [
                make_exposure(name, arms) | {"exposed_at": random_timestamp()}
                for name, arms in experiments.items()
                for _ in range(60)
            ]
        ),
        "interest_categories": [
            {"interest": interest, "category": category}
            for interest, categories in {
                "cats": ["animals", "animals", "entertainment"],
                "hobby0": ["food", "animals"],
                "hobby1": ["no videos"],
                "hobby2": ["unwatched"],
                "": ["", "Food"],
            }.items()
            for category in categories
        ],
        "stop_words": [{"word": "the"}, {"word": "of"}],
    }
