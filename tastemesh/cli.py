"""The command line: `python -m tastemesh <command> --help`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemesh import schemas
from tastemesh.dataset import StoredDataset
from tastemesh.operators.business_similarity import MIN_JACCARD
from tastemesh.operators.user_similarity import DEFAULT_NEIGHBOR_RULE, NeighborRule
from tastemesh.plans import (
    chain,
    delivery,
    experiment,
    export,
    load,
    property_graph,
    serve,
    similarity,
    subsets,
)
from tastemesh.queries import find_query
from tastemesh.recommend.popular_as_of import FALLBACKS
from tastemesh.session import build_session
from tastemesh.sources.files import RefusedInput, validate_file_report
from tastemesh.sources.graph_csv import RECORDS_PER_FILE
from tastemesh.sources.ratings_csv import RatingFiles
from tastemesh.sources.store import Store
from tastemesh.sources.tables import stream_file_names, stream_folder
from tastemesh.streaming import requests, writes
from tastemesh.streaming.job import StreamJob, from_rating_files
from tastemesh.streaming.mixed import MixedStream

_MAX_DISPLAY_ROWS = 50

_STREAM_SCHEMAS = {
    "writes": schemas.RATING_WRITES_SCHEMA,
    "records": schemas.BUSINESS_RECORDS_SCHEMA,
    "requests": schemas.REQUESTS_SCHEMA,
}

# Each streaming job, and the option that names its input folder.
_STREAM_JOBS = {
    "ratings": (writes.upsert_ratings, "writes"),
    "businesses": (writes.upsert_businesses, "records"),
    "user-similarity": (writes.maintain_user_similarity, "writes"),
    "business-similarity": (writes.maintain_business_similarity, "records"),
    "popular": (writes.maintain_popular_lists, "writes"),
    "recommend": (writes.refresh_and_recommend, "writes"),
    "serve": (requests.serve, "requests"),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastemesh").setLevel(logging.INFO)
    try:
        args.run(build_session(f"tastemesh {args.command}"), args)
    except (RefusedInput, LookupError) as refusal:
        print(f"tastemesh {args.command}: {refusal}", file=sys.stderr)
        return 1
    return 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check ratings and metadata files, and fail if a strict load would."""
    reports = (
        [RatingFiles.read(spark, args.ratings, args.multiline).report()]
        if args.ratings
        else []
    )
    reports += [load.validate_metadata(spark, args.metadata)] if args.metadata else []
    for report in reports:
        _write_or_show(report.orderBy("accepted", "file_name"))
    for report in reports:
        validate_file_report(report, "accepted")


def _subsets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut random subsets of businesses, with their ratings and metadata, out of a dump."""
    store = Store(spark, args.output)
    subsets.create_subsets_from_files(
        store, args.ratings, args.metadata, args.sizes, args.seed, args.multiline
    )
    _write_or_show(store.read("counts").orderBy("subset_size"))
    for size in args.sizes:
        print(store.folder(f"ratings_{size}"), store.folder(f"businesses_{size}"))


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write new ratings for random pairs of a known user and business that have none yet."""
    store = Store(spark, args.output)
    export.generate_ratings(store, *_read_dump(store, args), args.size, args.seed)
    print(store.folder("generated_ratings_csv"))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clear a dataset, create its tables, load files into it, or any of these together."""
    store = Store(spark, args.dataset)
    if args.load:
        options = load.LoadOptions(
            args.clear, args.strict, args.multiline, args.weighting
        )
        load.load_files(
            store, *_get_required_args(args, "ratings", "metadata"), options
        )
    elif args.clear or args.schema:
        load.reset_dataset(store, args.clear, args.schema)
    else:
        raise RefusedInput("nothing to do: give --clear, --schema or --load")


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a ratings CSV file or folder into a dataset, and refresh the similarity of its users."""
    load.apply_ratings(Store(spark, args.dataset), args.ratings, args.multiline)


def _cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a dataset's ratings in hash buckets, so that small batches and requests read only part of them."""
    store = Store(spark, args.dataset)
    delivery.cluster_ratings(store, args.buckets)
    store.publish()


def _similarity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the similarity tables of a dataset."""
    store = Store(spark, args.dataset)
    if args.only != "businesses":
        similarity.rebuild_users(store, _rule(args))
    if args.only != "users":
        similarity.rebuild_businesses(
            store, args.min_jaccard, list_pairs=not args.compact
        )
    store.publish()


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer one request, or a Parquet table of requests."""
    dataset = StoredDataset(Store(spark, args.dataset))
    if args.requests:
        answers = serve.recommend(
            dataset, spark.read.parquet(args.requests), args.method
        )
    else:
        answers = serve.recommend_one(
            dataset,
            args.user,
            *_get_required_args(args, "category"),
            args.limit,
            args.method,
        )
    _write_or_show(answers, args.output)


def _precompute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store user-based recommendations in one category for every user."""
    store = Store(spark, args.dataset)
    serve.precompute_recommendations(
        store, StoredDataset(store), args.category, args.limit
    )


def _chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load files, build similarity and answer requests, resuming where an earlier run stopped."""
    paths = args.ratings, args.metadata, args.requests
    options = args.method, _rule(args), args.min_jaccard, args.multiline
    answers = chain.run_chain(Store(spark, args.dataset), *paths, *options)
    _write_or_show(answers.orderBy("request_id", "rank"))


def _experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a dataset per subset size and compare the recommenders' reach on them."""
    asked = spark.read.parquet(args.requests)
    inputs = Store(spark, f"{args.output}/inputs")
    dump = _read_dump(inputs, args)
    inputs.publish()
    _write_or_show(
        experiment.run_experiment(*dump, asked, args.output, args.sizes, seed=args.seed)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a folder in which Parquet files, or ratings CSV files, arrive."""
    (start, option), job = _STREAM_JOBS[args.job], _build_stream_job(args)
    if option == "writes" and args.writes_csv:
        files = stream_file_names(spark, args.writes_csv, args.files_per_batch)
        query = start(
            replace(job, unpack=partial(from_rating_files, multiline=args.multiline)),
            files,
        )
    elif option == "requests" and args.answers:
        query = start(
            replace(job, root=args.answers),
            _read_input_stream(spark, args, option),
            dataset_root=args.dataset,
        )
    else:
        query = start(job, _read_input_stream(spark, args, option))
    query.awaitTermination()


def _mixed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a stream of requests, each as of its own time, while a stream of writes is applied."""
    patience = (
        None
        if args.patience_seconds is None
        else timedelta(seconds=args.patience_seconds)
    )
    mixed = MixedStream(_build_stream_job(args), args.fallback, patience=patience)
    mixed.start(
        _read_input_stream(spark, args, "requests"),
        _read_input_stream(spark, args, "writes"),
    ).awaitTermination()
    if not args.more_to_come:
        mixed.finish(spark)


def _graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a dataset and both its similarities as node and relationship files for a graph database."""
    output = Store(spark, args.output)
    property_graph.export_graph(
        Store(spark, args.dataset), output, args.records_per_file
    )
    for kind in (*property_graph.NODES, *property_graph.RELATIONSHIPS):
        print(kind.name, output.folder(kind.name))


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a stored table, or copy it to plain Parquet."""
    _write_or_show(Store(spark, args.dataset).read(args.table), args.output)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the latest version of a dataset does not use."""
    for folder in Store(spark, args.dataset).unused_folders():
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job from `tastemesh.queries` on a folder of raw Parquet tables."""
    _write_or_show(find_query(args.name)(spark, args.data_dir), args.output)


def _read_dump(store: Store, args: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    return load.read_metadata(
        store.spark, args.metadata
    ), subsets.read_parseable_ratings(store, args.ratings, args.multiline)


def _build_stream_job(args: argparse.Namespace) -> StreamJob:
    return StreamJob(
        args.dataset,
        args.checkpoint,
        args.delivery,
        args.trigger_seconds,
        args.rows_per_batch,
    )


def _read_input_stream(
    spark: SparkSession, args: argparse.Namespace, option: str
) -> DataFrame:
    return stream_folder(
        spark,
        *_get_required_args(args, option),
        _STREAM_SCHEMAS[option],
        args.files_per_batch,
    )


def _rule(args: argparse.Namespace) -> NeighborRule:
    return NeighborRule(args.min_common_items, args.min_cosine)


def _get_required_args(args: argparse.Namespace, *names: str) -> list[str]:
    if missing := [f"--{name}" for name in names if getattr(args, name) is None]:
        raise RefusedInput(f"missing {' and '.join(missing)}")
    return [getattr(args, name) for name in names]


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemesh", description="Local-business recommendations on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *required: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for path in (*required, *optional):
            sub.add_argument(f"--{path}", required=path in required, metavar="PATH")
        if {"ratings", "writes-csv"} & {*required, *optional}:
            sub.add_argument(
                "--multiline",
                action="store_true",
                help="ratings files have line breaks inside quotes",
            )
        return sub

    def with_stream_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--delivery",
            default="stream",
            help="name of the source within which seq orders the rows",
        )
        sub.add_argument(
            "--trigger-seconds",
            type=int,
            help="keep running; without it, stop at the end of the input",
        )
        sub.add_argument("--files-per-batch", type=int)
        sub.add_argument(
            "--rows-per-batch", type=int, help="refresh and publish after so many rows"
        )
        return sub

    def with_thresholds(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--min-common-items",
            type=int,
            default=DEFAULT_NEIGHBOR_RULE.min_common_items,
        )
        sub.add_argument(
            "--min-cosine", type=float, default=DEFAULT_NEIGHBOR_RULE.min_similarity
        )
        sub.add_argument("--min-jaccard", type=float, default=MIN_JACCARD)
        return sub

    def with_sizes(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--sizes",
            type=int,
            nargs="+",
            default=subsets.SUBSET_SIZES,
            help="numbers of businesses",
        )
        sub.add_argument("--seed", type=int, default=42)

    command(_validate, optional=["ratings", "metadata"])
    with_sizes(command(_subsets, "ratings", "metadata", "output"))

    sub = command(_generate, "ratings", "metadata", "output")
    sub.add_argument("--size", type=int, default=9000)
    sub.add_argument("--seed", type=int, default=12345)

    sub = command(_load, "dataset", optional=["ratings", "metadata"])
    sub.add_argument(
        "--clear", action="store_true", help="start from nothing instead of merging"
    )
    sub.add_argument(
        "--schema",
        action="store_true",
        help="create missing tables; --load does so too",
    )
    sub.add_argument(
        "--load", action="store_true", help="load --ratings and --metadata"
    )
    sub.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line or an unknown business",
    )
    sub.add_argument(
        "--weighting",
        choices=["fractional", "unit"],
        default="fractional",
        help="category weights",
    )

    command(_apply, "dataset", "ratings")
    command(_cluster, "dataset").add_argument(
        "--buckets", type=int, help="by default, one per shuffle partition"
    )

    sub = with_thresholds(command(_similarity, "dataset"))
    sub.add_argument("--only", choices=["users", "businesses"])
    sub.add_argument(
        "--compact",
        action="store_true",
        help="keep similar businesses as blocks, without listing pairs",
    )

    sub = command(_recommend, "dataset", optional=["requests", "output"])
    sub.add_argument("--user")
    sub.add_argument("--category")
    sub.add_argument("--limit", type=int)
    sub.add_argument(
        "--method", choices=serve.RECOMMENDERS, default=serve.DEFAULT_METHOD
    )

    sub = command(_precompute, "dataset")
    sub.add_argument("--category", default="Restaurant")
    sub.add_argument("--limit", type=int, default=5)

    sub = with_thresholds(command(_chain, "dataset", "ratings", "metadata", "requests"))
    sub.add_argument(
        "--method", choices=serve.RECOMMENDERS, default="user_based_or_listed"
    )

    with_sizes(command(_experiment, "ratings", "metadata", "requests", "output"))

    sub = with_stream_options(
        command(
            _stream, "dataset", "checkpoint", optional=[*_STREAM_SCHEMAS, "writes-csv"]
        )
    )
    sub.add_argument("job", choices=_STREAM_JOBS)
    sub.add_argument(
        "--answers",
        metavar="PATH",
        help="for serve: keep the answers in a store of their own",
    )

    sub = with_stream_options(
        command(_mixed, "dataset", "checkpoint", "requests", "writes")
    )
    sub.add_argument("--fallback", choices=FALLBACKS, default="listed")
    sub.add_argument(
        "--patience-seconds",
        type=int,
        help="how far one stream may get ahead before it stops waiting",
    )
    sub.add_argument(
        "--more-to-come",
        action="store_true",
        help="leave the last requests waiting for later writes",
    )

    command(_graph, "dataset", "output").add_argument(
        "--records-per-file", type=int, default=RECORDS_PER_FILE
    )
    command(_show, "dataset", optional=["output"]).add_argument("table")
    command(_unused, "dataset")
    command(_query, "data-dir", optional=["output"]).add_argument("name")
    return parser
