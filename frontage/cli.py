"""The command line: ``python -m frontage COMMAND``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from frontage.jobs import JOBS, TOPICS
from frontage.models.classifiers import BOOSTING_SIZES, FOREST_SIZES
from frontage.models.tuning import GRIDS
from frontage.operators.rows import preview_rows
from frontage.plans.loads import load_warehouse
from frontage.plans.publication import PUBLISHED_TABLES
from frontage.plans.site_selection import run_site_selection
from frontage.plans.stages import close_run
from frontage.runtime import build_session
from frontage.sources.database import Database
from frontage.sources.listing_drops import ingest_listing_files
from frontage.sources.raw import RawTables
from frontage.sources.store import Store
from frontage.streaming.competitors import (
    CompetitorLoad,
    CompetitorRollup,
    DailyLabelCounts,
)
from frontage.streaming.job import FILES_PER_BATCH
from frontage.streaming.listings import CurrentListings, ListingScores
from frontage.warehouse.publishing import publish_tables
from frontage.warehouse.star import (
    PRIMARY_KEYS,
    DatabaseStarSchema,
    DerivedStarSchema,
    Star,
    StoredStarSchema,
)

STREAMS = {
    kind.name: kind
    for kind in (
        CompetitorLoad,
        CompetitorRollup,
        DailyLabelCounts,
        CurrentListings,
        ListingScores,
    )
}


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_raw_tables(options: Namespace) -> RawTables:
    return RawTables(_get_session(), options.input)


def _get_store(options: Namespace) -> Store:
    return Store(_get_session(), options.store)


def _get_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise SystemExit("name the database in FRONTAGE_JDBC_URL")
    return database


def _get_star_schema(options: Namespace) -> Star:
    match options.warehouse:
        case "store":
            return StoredStarSchema(_get_raw_tables(options), _get_store(options))
        case "database":
            return DatabaseStarSchema(_get_raw_tables(options), _get_database())
    return DerivedStarSchema(_get_raw_tables(options))


def _moment(text: str) -> datetime:
    """An ISO time, in UTC unless it names an offset."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _get_model_sizes(options: Namespace) -> dict[str, object]:
    """The model sizes that were asked for, by the names of the parameters that take them."""
    name = options.model_size or "short"
    forest, grid = FOREST_SIZES[options.forest_size or name], GRIDS[name]
    if options.min_leaf_rows:
        forest = replace(forest, min_leaf_rows=options.min_leaf_rows)
        grid = [
            replace(size, min_leaf_rows=size.min_leaf_rows * options.min_leaf_rows)
            for size in grid
        ]
    boosting = (
        {"boosting_size": BOOSTING_SIZES[options.model_size]}
        if options.model_size
        else {}
    )
    return {"forest_size": forest, "forest_sizes": grid, **boosting}


def run(options: Namespace) -> None:
    """Load the warehouse, train the model and score every property. Resumes a stopped run."""
    size = BOOSTING_SIZES.get(options.model_size)
    print(
        "ran:",
        *run_site_selection(
            _get_raw_tables(options),
            _get_store(options),
            options.run_time,
            size,
            options.stop_before,
        ),
    )


def load(options: Namespace) -> None:
    """Load the six warehouse tables, or only one. Resumes a stopped run."""
    print(
        "ran:",
        *load_warehouse(
            _get_raw_tables(options),
            _get_store(options),
            options.only,
            options.stop_before,
        ),
    )


def abandon(options: Namespace) -> None:
    """Give up a stopped run, so that the next one starts from the beginning."""
    close_run(_get_store(options))


def jobs(options: Namespace) -> None:
    """List the batch jobs."""
    for topic, members in TOPICS.items():
        print(topic)
        for member in members:
            print(f"  {member.__name__:32}{inspect.getdoc(member).splitlines()[0]}")


def job(options: Namespace) -> None:
    """Run one batch job and store its rows as the table results/NAME."""
    parameters = inspect.signature(JOBS[options.name]).parameters
    if options.warehouse != "raw" and "source" not in parameters:
        raise SystemExit(f"{options.name} reads raw tables only")
    offered = {
        "data_dir": options.input,
        "source": _get_star_schema(options),
        "output_dir": options.store,
        "run_time": options.run_time,
        **_get_model_sizes(options),
    }
    store = _get_store(options)
    rows = JOBS[options.name](
        store.spark,
        **{name: value for name, value in offered.items() if name in parameters},
    )
    preview_rows(store.write(f"results/{options.name}", rows), options.rows).show(
        options.rows
    )


def sql(options: Namespace) -> None:
    """Query the warehouse tables by name, and print the first rows."""
    _get_star_schema(options).sql(options.text).show(options.rows, truncate=False)


def show(options: Namespace) -> None:
    """Print the first rows of a stored table."""
    store = _get_store(options)
    rows = (
        STREAMS[options.table].stored(store)
        if options.table in STREAMS
        else store.read(options.table)
    )
    preview_rows(rows, options.rows).show(options.rows)


def ingest(options: Namespace) -> None:
    """Read a folder of listing CSV drops into the store, and count their lines by status."""
    ingest_listing_files(_get_session(), options.drops, options.store).groupBy(
        "status"
    ).count().orderBy("status").show()


def publish(options: Namespace) -> None:
    """Copy the stored warehouse, predictions and fact table to the database in FRONTAGE_JDBC_URL."""
    print(
        "published:",
        *publish_tables(_get_store(options), PUBLISHED_TABLES, _get_database()),
    )


def stream(options: Namespace) -> None:
    """Keep a stored table current with the Parquet files that arrive in an inbox."""
    stream_job = STREAMS[options.name](_get_store(options), _get_star_schema(options))
    stream_job.start(
        options.inbox, options.files_per_batch, options.every
    ).awaitTermination()


def _build_parser() -> ArgumentParser:
    shared = {
        "--input": {"required": True, "help": "the folder of raw tables"},
        "--store": {
            "required": True,
            "help": "the folder of written tables and models",
        },
        "--warehouse": {
            "choices": ["raw", "store", "database"],
            "default": "raw",
            "help": "where the star schema comes from (default: derived from the raw tables)",
        },
        "--run-time": {
            "type": _moment,
            "default": datetime.now(UTC),
            "help": "stamped on fact rows (default: now)",
        },
        "--model-size": {
            "choices": list(BOOSTING_SIZES),
            "help": "default: that of the saved model, or short",
        },
        "--stop-before": {
            "metavar": "STAGE",
            "help": "leave this stage and the later ones for the next start",
        },
        "--rows": {
            "type": int,
            "default": 10,
            "help": "how many rows to print (default: 10)",
        },
    }
    parser = ArgumentParser(
        "frontage", description="Site-selection analytics for commercial properties."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable[[Namespace], None], *flags: str) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        for flag in flags:
            own.add_argument(flag, **shared[flag])
        return own

    command(run, "--input", "--store", "--run-time", "--model-size", "--stop-before")
    command(load, "--input", "--store", "--stop-before").add_argument(
        "--only", choices=list(PRIMARY_KEYS)
    )
    command(abandon, "--store")
    command(jobs)
    one_job = command(
        job, "--input", "--store", "--warehouse", "--run-time", "--model-size", "--rows"
    )
    one_job.add_argument("name", choices=list(JOBS), metavar="NAME")
    one_job.add_argument(
        "--forest-size", choices=list(FOREST_SIZES), help="default: as --model-size"
    )
    one_job.add_argument(
        "--min-leaf-rows",
        type=int,
        help="the fewest training rows in a leaf of a forest",
    )
    command(sql, "--input", "--store", "--warehouse", "--rows").add_argument("text")
    command(show, "--store", "--rows").add_argument("table")
    command(ingest, "--store").add_argument("drops")
    command(publish, "--store")
    one_stream = command(stream, "--input", "--store", "--warehouse")
    one_stream.add_argument("name", choices=list(STREAMS))
    one_stream.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    one_stream.add_argument(
        "--every", help='as in "5 minutes" (default: process what is there and end)'
    )
    one_stream.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="default: %(default)s",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command in ``arguments``, or else on the command line."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("frontage").setLevel(logging.INFO)
    options.action(options)
