"""The command line: ``python -m clipwise <command> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clipwise.operators.engagement_model import OBJECTIVES
from clipwise.operators.evaluation import prediction_quality
from clipwise.plans import (
    candidates,
    datasets,
    features,
    incremental,
    models,
    online,
    ranker,
    reports,
    similarity,
)
from clipwise.plans.feature_refresh import (
    SOURCE_TABLES,
    refresh_features,
    initialize_features,
)
from clipwise.plans.history_ranker import compare_rankers
from clipwise.plans.recommendations import RANKING_WEIGHTS, evaluate_ranker, recommend
from clipwise.queries import all_queries
from clipwise.session import build_session
from clipwise.settings import INDEX_KINDS, LIST_SIZE, STRATEGY_WEIGHTS, Settings
from clipwise.sources.inbox import read_inbox
from clipwise.sources.key_value import redis_at
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import materialize
from clipwise.sources.store import Store, publish_table
from clipwise.streaming import attribution, ingest, metrics, playbacks, search

Arguments = argparse.Namespace

# Each streaming job with the tables whose inboxes it reads.
_STREAMS = {
    "ingest": (ingest.ingest_interactions, ["interactions"]),
    "late-rows": (ingest.divert_late_rows, ["interactions"]),
    "profiles": (ingest.upsert_profiles, ["user_arrivals"]),
    "hourly-metrics": (metrics.track_hourly_metrics, ["interactions"]),
    "category-metrics": (metrics.track_category_metrics, ["interactions"]),
    "user-statistics": (metrics.track_user_statistics, ["interactions"]),
    "trending": (metrics.track_trending_videos, ["interactions"]),
    "serving-alerts": (metrics.track_serving_alerts, ["served_lists"]),
    "sessions": (playbacks.track_sessions, ["playbacks"]),
    "enrichment": (playbacks.enrich_playbacks, ["playbacks"]),
    "attribution": (attribution.attribute_views, ["served_lists", "interactions"]),
    "vector-search": (search.answer_queries, ["candidate_requests"]),
}

# The streaming jobs that also read a folder that stands still, and what it holds.
_STATIC_INPUTS = {
    "profiles": "raw data",
    "enrichment": "features",
    "vector-search": "a video index",
}


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Check a dataset and publish it, with statistics, as a raw-data folder."""
    _show(
        datasets.publish_dataset(spark, args.source, args.raw, args.from_pandas).read(
            "statistics"
        )
    )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import users, videos and interactions, and supply the interest maps and stop words that they lack."""
    stop_words = args.stop_words.read_text("utf-8").split() if args.stop_words else None
    store = datasets.import_dataset(
        spark, args.source, args.raw, stop_words, _load_settings(args).features
    )
    _show(store.read("vocabulary_changes").groupBy("change_kind").count())


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append the chunks that the stored tables lack."""
    store = incremental.append_chunks(
        spark, args.source, args.output, args.max_chunks, args.reset
    )
    for name, done in store.notes["progress"].items():
        print(f"{name}: {len(done['chunks'])} chunks, {done['rows']} rows")
    print(
        "complete" if store.notes["complete"] else "chunks are left; run again to go on"
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Sort interactions into accepted and quarantined ones."""
    datasets.quarantine_interactions(spark, args.raw, args.output)


def _sessionize(spark: SparkSession, args: Arguments) -> None:
    """Turn raw playbacks into views with sessions."""
    datasets.convert_playbacks(spark, args.raw, args.output)


def _merge_catalog(spark: SparkSession, args: Arguments) -> None:
    """Merge video arrivals into the stored catalog."""
    data = RawData(spark, args.raw)
    incremental.merge_catalog(data["videos"], data["video_arrivals"], args.output)


def _merge_statistics(spark: SparkSession, args: Arguments) -> None:
    """Merge new chunks of interactions into the stored video statistics."""
    incremental.merge_video_statistics(
        RawData(spark, args.raw)["interactions"], args.output
    )


def _features(spark: SparkSession, args: Arguments) -> None:
    """Build user features, video features, training sets and fitted state."""
    store = features.build_features(
        spark,
        args.raw,
        args.features,
        _load_settings(args).features,
        args.training_sets,
    )
    if args.training_sets:
        _show(features.summarise_training_sets(store))


def _arrival_features(spark: SparkSession, args: Arguments) -> None:
    """Compute features for arriving users and videos with saved state."""
    features.write_arrival_features(spark, args.raw, args.features, args.output)


def _refresh_features(spark: SparkSession, args: Arguments) -> None:
    """Merge the new chunks of views, profiles and videos in DELIVERIES into the feature tables."""
    data = RawData(spark, args.deliveries)
    if args.start_with:
        initialize_features(
            data["users"],
            data["videos"],
            data["interactions"].limit(0),
            args.start_with,
            args.features,
        )
    store = refresh_features(
        spark,
        args.features,
        {feed: data[feed] for feed in SOURCE_TABLES if feed in data},
    )
    for feed, chunks in store.notes["merged_chunks"].items():
        print(f"{feed}: {len(chunks)} chunks are merged")


def _watch_histories(spark: SparkSession, args: Arguments) -> None:
    """Write the history and session vectors of every view."""
    features.write_watch_histories(
        spark, args.raw, args.output, _load_settings(args).features.video_dim
    )


def _index(spark: SparkSession, args: Arguments) -> None:
    """Build the retrieval index from saved features."""
    candidates.build_retrieval_index(
        spark, args.features, args.index, _load_settings(args)
    )


def _candidates(spark: SparkSession, args: Arguments) -> None:
    """Answer the table of requests from a saved retrieval index."""
    candidates.write_request_candidates(
        spark,
        args.raw,
        args.index,
        args.output,
        _load_settings(args).retrieval,
        args.kind,
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Go from raw data to a published list for every user, resuming a stopped run."""
    candidates.refresh_candidates(spark, args.raw, args.output, _load_settings(args))


def _default_lists(spark: SparkSession, args: Arguments) -> None:
    """Write every user's list from popularity and interests alone."""
    candidates.write_default_lists(spark, args.raw, args.output, _load_settings(args))


def _related(spark: SparkSession, args: Arguments) -> None:
    """Write the most similar other videos of every video."""
    similarity.write_related_videos(
        spark, args.raw, args.output, dim=_load_settings(args).features.video_dim
    )


def _video_index(spark: SparkSession, args: Arguments) -> None:
    """Index the catalog's content vectors, or apply video arrivals to a clustered index."""
    if args.update:
        similarity.update_video_index(
            RawData(spark, args.raw)["video_arrivals"], args.index
        )
    else:
        settings = _load_settings(args)
        similarity.index_videos(
            spark, args.raw, args.index, settings.index, settings.features.video_dim
        )


def _search(spark: SparkSession, args: Arguments) -> None:
    """Find the nearest videos for the query vectors of the table of requests."""
    requests = RawData(spark, args.raw)["candidate_requests"]
    similarity.search_videos(requests, args.index, args.output, args.k, args.n_probe)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a model of likes, skips or the share watched, and show its quality."""
    scored = models.train_and_validate(spark, args.raw, args.model, args.objective)
    _show(prediction_quality(materialize(scored.select("label", "prediction"))))


def _train_factors(spark: SparkSession, args: Arguments) -> None:
    """Learn and save user and video vectors from viewing history."""
    models.train_factors(spark, args.raw, args.output)


def _rank(spark: SparkSession, args: Arguments) -> None:
    """Train a model of likes, and write every user's candidates in its order."""
    models.rank_candidates(spark, args.raw, args.model, args.output)


def _train_ranker(spark: SparkSession, args: Arguments) -> None:
    """Train the transformer ranker on saved training sets, resuming from its last epoch."""
    ranker.train_ranker(
        spark,
        args.features,
        args.model,
        _load_settings(args).ranker,
        args.max_epochs,
        args.histories,
    )


def _compare_history(spark: SparkSession, args: Arguments) -> None:
    """Train the ranker with and without saved watch histories, and show how well each orders the validation views."""
    _show(
        compare_rankers(
            spark,
            args.features,
            args.histories,
            args.output,
            _load_settings(args).ranker,
        ).read("quality")
    )


def _recommend(spark: SparkSession, args: Arguments) -> None:
    """Retrieve candidates for the table of requests, and order them with a saved transformer ranker."""
    requests = RawData(spark, args.raw)["candidate_requests"]
    recommend(
        requests,
        args.raw,
        args.model,
        args.output,
        args.ranking_weights,
        _load_settings(args).retrieval,
    )


def _evaluate_ranker(spark: SparkSession, args: Arguments) -> None:
    """Judge a saved transformer ranker on the validation sessions, and show it beside earlier runs."""
    store = evaluate_ranker(
        spark, args.raw, args.model, args.output, args.run_name, args.ranking_weights
    )
    _show(store.read("summaries").orderBy("k", "run_name"))


def _assign(spark: SparkSession, args: Arguments) -> None:
    """Assign every user to an arm of each experiment."""
    reports.write_assignments(
        spark, args.raw, args.output, args.experiments, args.treatment_share
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Turn saved features and refreshed candidates into records for the online store."""
    lists = online.collect_lists_per_user(
        Store(spark, args.candidates).read(candidates.CANDIDATES_TABLE)
    )
    online.export_to_online_store(
        args.features, lists, args.output, args.redis and redis_at(args.redis)
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files in INBOX/<table>."""
    job, tables = _STREAMS[args.job]
    if args.job in _STATIC_INPUTS and not args.using:
        raise SystemExit(
            f"{args.job} needs --using, a folder of {_STATIC_INPUTS[args.job]}"
        )
    standing = [args.using] if args.job in _STATIC_INPUTS else []
    streams = (
        read_inbox(
            spark, f"{args.inbox}/{table}", table, args.max_files, args.nanoseconds
        )
        for table in tables
    )
    job(*standing, *streams, args.output, args.every).awaitTermination()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite tables that many batches have added to, and list the folders that are no longer used."""
    store = Store(spark, args.output)
    for name in args.tables:
        store.compact(name)
    print("\n".join(store.commit().unused_folders()))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query, and show its first rows or store them all."""
    result = all_queries()[args.name](spark, args.raw)
    _show(publish_table(result, args.output, args.name) if args.output else result)


def _show(rows: DataFrame) -> None:
    rows.show(truncate=40)


def _load_settings(args: Arguments) -> Settings:
    """The configuration file, or the defaults, with any options of the same names laid over it."""
    settings = (
        Settings.from_toml(args.config.read_text()) if args.config else Settings()
    )
    given = {name: value for name, value in vars(args).items() if value is not None}
    sections = {
        name: replace(
            section,
            **{
                field.name: given[field.name]
                for field in fields(section)
                if field.name in given
            },
        )
        for name, section in vars(settings).items()
    }
    return Settings(**sections)


def _weights(text: str) -> dict[str, float]:
    return dict(zip(STRATEGY_WEIGHTS, map(float, text.split(",")), strict=True))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clipwise", description="Data jobs of a short-video recommender."
    )
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; by default spark-submit decides",
    )
    parser.add_argument("--config", type=Path, help="a TOML file of settings")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, folders: str, numbers: str = ""
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for folder in folders.split():
            options.add_argument(folder, metavar=folder.upper(), help="a folder")
        for number in numbers.split():
            options.add_argument(number, type=int)
        return options

    command(_publish, "source raw").add_argument(
        "--from-pandas", action="store_true", help="convert a pandas export"
    )
    command(_append, "source output", "--max-chunks").add_argument(
        "--reset", action="store_true", help="start anew"
    )
    for simple in (
        _quarantine,
        _sessionize,
        _merge_catalog,
        _merge_statistics,
        _watch_histories,
    ):
        command(simple, "raw output")
    command(_import, "source raw").add_argument(
        "--stop-words", type=Path, help="a text file that replaces the default"
    )

    building = command(
        _features, "raw features", "--user-dim --video-dim --context-dim"
    )
    building.add_argument("--validation-share", type=float)
    building.add_argument("--hide-outcomes", action=argparse.BooleanOptionalAction)
    building.add_argument(
        "--training-sets", action=argparse.BooleanOptionalAction, default=True
    )
    command(_arrival_features, "raw features output")
    refreshing = command(_refresh_features, "deliveries features")
    refreshing.add_argument(
        "--start-with",
        metavar="STATE",
        help="begin anew, with the fitted state in this folder",
    )

    indexing = command(_index, "features index", "--n-cells --n-probe")
    fusing = command(_candidates, "raw index output"), command(_refresh, "raw output")
    video_indexing = command(_video_index, "raw index", "--n-cells --n-probe")
    video_indexing.add_argument(
        "--update", action="store_true", help="apply arrivals instead of building"
    )
    for options in (indexing, *fusing, video_indexing):
        options.add_argument(
            "--kind", choices=INDEX_KINDS, help="how vectors are searched"
        )
    for options in fusing:
        options.add_argument("--n-candidates", type=int)
        options.add_argument(
            "--weights", type=_weights, metavar=",".join(STRATEGY_WEIGHTS).upper()
        )
    command(_search, "raw index output", "--n-probe").add_argument(
        "-k", type=int, default=LIST_SIZE
    )
    command(_default_lists, "raw output")
    command(_related, "raw output")

    command(_train, "raw model").add_argument("objective", choices=OBJECTIVES)
    command(_train_factors, "raw output")
    command(_rank, "raw model output")
    training = command(_train_ranker, "features model", "--max-epochs --n-shards")
    training.add_argument(
        "--histories",
        help="a folder of watch histories, which the ranker then takes as input too",
    )
    command(_compare_history, "features histories output")
    recommending = command(_recommend, "raw model output")
    judging = command(_evaluate_ranker, "raw model output")
    judging.add_argument("run_name")
    for options in (recommending, judging):
        options.add_argument(
            "--ranking-weights",
            type=float,
            nargs=2,
            default=RANKING_WEIGHTS,
            help="click, diversity",
        )
    assigning = command(_assign, "raw output")
    assigning.add_argument("experiments", nargs="+")
    assigning.add_argument("--treatment-share", type=float, default=0.5)
    command(_export, "features candidates output").add_argument(
        "--redis", metavar="URL", help="also send them there"
    )

    streaming = command(_stream, "inbox output", "--max-files")
    streaming.add_argument("job", choices=_STREAMS)
    streaming.add_argument(
        "--using",
        help="the folder of raw data, features or index that the job reads besides",
    )
    streaming.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    streaming.add_argument(
        "--nanoseconds",
        action="store_true",
        help="the files store times as pandas does",
    )
    command(_compact, "output").add_argument("tables", nargs="+")
    querying = command(_query, "raw")
    querying.add_argument(
        "name", choices=all_queries(), metavar="NAME", help=", ".join(all_queries())
    )
    querying.add_argument("--output", help="a folder to store the result in")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clipwise").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(master=args.master), args)
