"""Command-line interface with one subcommand per job, intended for use by a scheduler."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions import clock
from skyledger.models import feels_like, precipitation
from skyledger.operators.filters import filter_by_time_range
from skyledger.plans import (
    cities,
    dashboard,
    extraction,
    hourly,
    legacy,
    locations,
    maintenance,
    measures,
    relational,
    roster,
    staging,
    trends,
    views,
)
from skyledger.queries.catalog import QUERIES, run_query
from skyledger.queries.support import format_for_output
from skyledger.session import build_session
from skyledger.sources.http import FetchPolicy, HttpTransport
from skyledger.sources.inputs import copy_input, has_input, read_input
from skyledger.sources.jdbc import Database
from skyledger.sources.store import Store
from skyledger.sources.tables import BASE_TABLES, CITIES, LEGACY_WEATHER, OBSERVATIONS
from skyledger.streaming import ingest, monitors, runner, serving

STREAMS = {
    "ingest": (ingest.follow_configuration, schemas.FORECAST_RESPONSES),
    "alerts": (monitors.alert_on_fetch_errors, schemas.FORECAST_RESPONSES),
    "dedupe": (ingest.dedupe_observations, schemas.WEATHER_DATA),
    "latest": (serving.serve_latest_conditions, schemas.WEATHER_DATA),
    "analytics": (serving.serve_weather_analytics, schemas.WEATHER_DATA),
    "quality": (monitors.check_hourly_quality, schemas.WEATHER_DATA),
    "sessions": (monitors.track_reporting_sessions, schemas.WEATHER_DATA),
}
MODELS = {"feels-like": feels_like, "precipitation": precipitation}


def _moment(text: str) -> datetime:
    return clock.as_utc(datetime.fromisoformat(text))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def _option(
    *flags: str, **kwargs
) -> Callable[[argparse.ArgumentParser], argparse.Action]:
    return lambda parser: parser.add_argument(*flags, **kwargs)


STORE_OPTION = _option("--store", required=True, help="folder of the store")
INPUTS_OPTION = _option(
    "--inputs", required=True, help="folder of input tables, or a store"
)
OUTPUT_OPTION = _option(
    "--output", help="new folder for the result as Parquet; without it, show a part"
)
NOW_OPTION = _option(
    "--now", type=_moment, help="ISO time of the run, UTC if naive; default: the clock"
)
SINCE_OPTION = _option(
    "--since", type=_moment, help="only observations read from this time on"
)
RETENTION_DAYS_OPTION = _option(
    "--days-to-keep", type=int, default=maintenance.DAYS_TO_KEEP
)
OFFSET_OPTION = _option(
    "--offset-minutes", dest="offset", type=_minutes, default=clock.COLLECTOR_OFFSET
)
TRUE_UTC_OPTION = _option(
    "--true-utc", action="store_true", help="read times in each city's zone"
)
TASKS_OPTION = _option(
    "--tasks", type=int, default=FetchPolicy.tasks, help="tasks that call the API"
)
RATE_LIMIT_OPTION = _option(
    "--calls-per-second", type=float, default=FetchPolicy.calls_per_second
)

_COMMANDS: list[tuple[Callable, Sequence[Callable]]] = []


def command(*options: Callable) -> Callable[[Callable], Callable]:
    """Register a function as a subcommand. A returned DataFrame is displayed or written."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _get_run_time(args: Namespace) -> datetime:
    return args.now or datetime.now(UTC)


def _build_fetch_policy(args: Namespace) -> FetchPolicy:
    return FetchPolicy(tasks=args.tasks, calls_per_second=args.calls_per_second)


@command(
    STORE_OPTION,
    _option("--inputs", help="folder of existing tables to start from"),
    NOW_OPTION,
)
def init(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the store's tables and add the default cities."""
    store = Store(spark, args.store)
    with store.transaction():
        for table in (OBSERVATIONS, CITIES, LEGACY_WEATHER):
            if args.inputs and has_input(spark, args.inputs, table):
                copy_input(store, args.inputs, table)
        default_cities_df = locations.read_default_cities(spark, args.inputs)
        return cities.initialize_store(store, default_cities_df, _get_run_time(args))


@command(STORE_OPTION, INPUTS_OPTION, NOW_OPTION, OUTPUT_OPTION)
def add_cities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the cities in city_additions to the configuration."""
    additions_df = read_input(
        spark, args.inputs, "city_additions", optional=["is_active"]
    )
    return cities.add_cities(
        Store(spark, args.store), additions_df, _get_run_time(args)
    )


@command(
    STORE_OPTION,
    _option("--api", required=True, help="base URL"),
    NOW_OPTION,
    TRUE_UTC_OPTION,
    TASKS_OPTION,
    RATE_LIMIT_OPTION,
)
def poll(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full hourly job: poll the API for configured cities, load responses and report."""
    store = Store(spark, args.store)
    hourly.poll_and_load(
        store,
        HttpTransport(args.api),
        _build_fetch_policy(args),
        _get_run_time(args),
        args.true_utc,
    )
    return hourly.last_run_report(store)


@command(STORE_OPTION, INPUTS_OPTION, NOW_OPTION, TRUE_UTC_OPTION)
def load_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the hourly job on API responses that have already landed."""
    store = Store(spark, args.store)
    hourly.run_hourly_job(store, args.inputs, _get_run_time(args), args.true_utc)
    return hourly.last_run_report(store)


@command(STORE_OPTION, NOW_OPTION, TRUE_UTC_OPTION)
def replay(spark: SparkSession, args: Namespace) -> str:
    """Replay quarantined responses whose location has since been configured."""
    store = Store(spark, args.store)
    known_locations = locations.read_locations(spark, args.store)
    return str(
        hourly.replay_quarantine(
            store, known_locations, _get_run_time(args), args.true_utc
        )
    )


@command(
    STORE_OPTION,
    INPUTS_OPTION,
    _option("--measures", nargs="+", choices=measures.OPTIONAL_MEASURES),
)
def extend(spark: SparkSession, args: Namespace) -> str:
    """Add measure columns to the observations and backfill them from landed API responses."""
    selected_measures = {
        name: measures.OPTIONAL_MEASURES[name]
        for name in args.measures or measures.OPTIONAL_MEASURES
    }
    responses_df = read_input(spark, args.inputs, "forecast_responses")
    return f"columns added: {measures.extend_measures(Store(spark, args.store), responses_df, selected_measures)}"


@command(
    STORE_OPTION,
    INPUTS_OPTION,
    NOW_OPTION,
    _option("--upsert", action="store_true", help="update known readings"),
)
def load_staged(spark: SparkSession, args: Namespace) -> DataFrame | str:
    """Load flat records staged by other collectors."""
    store = Store(spark, args.store)
    optional_columns = set(schemas.RECORD_FIELDS) - set(schemas.REQUIRED_COLUMNS)
    staged_df = read_input(spark, args.inputs, "staged_records", optional_columns)
    if args.upsert:
        return staging.upsert_records(store, staged_df).groupBy("action").count()
    return str(staging.load_records(store, staged_df, _get_run_time(args)).counts)


@command(
    STORE_OPTION,
    INPUTS_OPTION,
    NOW_OPTION,
    _option(
        "--api",
        help="poll the points of legacy_weather here instead of loading answers",
    ),
    _option(
        "--strict", action="store_true", help="stop with an error if any run failed"
    ),
    TASKS_OPTION,
    RATE_LIMIT_OPTION,
)
def load_legacy(spark: SparkSession, args: Namespace) -> str:
    """Run the legacy daily job."""
    store = Store(spark, args.store)
    now = _get_run_time(args)
    if args.api:
        points_df = read_input(spark, args.inputs, "legacy_weather")
        transport = HttpTransport(args.api)
        responses_df = extraction.land_current_weather(
            store, points_df, transport, now, _build_fetch_policy(args)
        )
    else:
        responses_df = read_input(spark, args.inputs, "legacy_responses")
    return str(legacy.run_daily_job(store, responses_df, now, args.strict).counts)


@command(
    STORE_OPTION,
    INPUTS_OPTION,
    NOW_OPTION,
    _option("--api", help="fetch the list from this URL instead of loading answers"),
    _option("--greeting", default=roster.GREETING),
)
def load_roster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the daily roster job."""
    store = Store(spark, args.store)
    if args.api:
        responses_df = extraction.land_roster(
            store, HttpTransport(args.api), _get_run_time(args), FetchPolicy()
        )
    else:
        responses_df = read_input(spark, args.inputs, "roster_responses")
    fallback_df = read_input(spark, args.inputs, "roster_fallback")
    roster.run_roster_job(store, responses_df, fallback_df, args.greeting)
    return store.last_written(roster.MESSAGES)


@command(STORE_OPTION, NOW_OPTION)
def merge_legacy(spark: SparkSession, args: Namespace) -> None:
    """Merge legacy weather records into the observations table."""
    store = Store(spark, args.store)
    legacy.merge_history(
        store, store.read(LEGACY_WEATHER), store.read(CITIES), _get_run_time(args)
    )


@command(STORE_OPTION, INPUTS_OPTION, NOW_OPTION, OFFSET_OPTION)
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate weather_data_v1 to a new store, adding the UTC timestamp column."""
    v1_df = read_input(spark, args.inputs, "weather_data_v1")
    maintenance.migrate_to_utc(
        Store(spark, args.store), v1_df, _get_run_time(args), args.offset
    )


@command(STORE_OPTION, OFFSET_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> str:
    """Backfill missing UTC timestamps."""
    result_df = maintenance.backfill_utc(Store(spark, args.store), args.offset)
    return f"{result_df.filter('backfilled').count()} rows backfilled"


@command(STORE_OPTION)
def dedupe(spark: SparkSession, args: Namespace) -> str:
    """Deduplicate observations, keeping the most recently stored row for each reading."""
    return f"{maintenance.deduplicate(Store(spark, args.store)).count()} readings had copies"


@command(STORE_OPTION, NOW_OPTION, RETENTION_DAYS_OPTION)
def retention(spark: SparkSession, args: Namespace) -> str:
    """Delete observations older than the retention period."""
    deleted_count = maintenance.apply_retention(
        Store(spark, args.store), _get_run_time(args), args.days_to_keep
    )
    return f"{deleted_count} rows deleted"


@command(STORE_OPTION, NOW_OPTION, RETENTION_DAYS_OPTION, OFFSET_OPTION, OUTPUT_OPTION)
def nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill, deduplicate and apply retention in a single rewrite."""
    store = Store(spark, args.store)
    return maintenance.nightly_maintenance(
        store, _get_run_time(args), args.days_to_keep, args.offset
    )


@command(
    STORE_OPTION,
    _option("--days", nargs="+", metavar="YYYY-MM-DD", help="default: all"),
)
def cluster(spark: SparkSession, args: Namespace) -> None:
    """Compact the observations and cluster them by day, city and time."""
    maintenance.cluster_observations(Store(spark, args.store), args.days)


@command(STORE_OPTION, SINCE_OPTION)
def rollup(spark: SparkSession, args: Namespace) -> None:
    """Aggregate observations into daily rollups that are kept beyond the retention period."""
    trends.roll_up_store(Store(spark, args.store), args.since and args.since.date())


@command(STORE_OPTION)
def retired(spark: SparkSession, args: Namespace) -> str:
    """List the folders that the store no longer uses."""
    return "\n".join(Store(spark, args.store).retired_folders())


@command(
    STORE_OPTION,
    INPUTS_OPTION,
    NOW_OPTION,
    _option(
        "--from", dest="start", type=_moment, help="default: seven days before now"
    ),
    _option("--to", dest="end", type=_moment, help="default: six hours after now"),
    _option("--cities", default="", help="names joined by |; default: all"),
    _option("--gauge-city", help="default: the first by name"),
)
def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's selector and five panels from the input observations."""
    default_selection = dashboard.Selection.default(_get_run_time(args))
    selection = dashboard.Selection(
        args.start or default_selection.start,
        args.end or default_selection.end,
        args.cities,
    )
    source_store = Store(spark, args.inputs)
    dashboard_store = Store(spark, args.store)
    if source_store.has(OBSERVATIONS):
        observations_df = source_store.read(OBSERVATIONS)
        latest_df = views.read_latest_rows(source_store)
    else:
        observations_df = read_input(spark, args.inputs, "weather_data")
        latest_df = None
    dashboard.refresh_dashboard(
        dashboard_store, observations_df, selection, args.gauge_city, latest_df
    )


@command(
    _option("name", choices=STREAMS),
    STORE_OPTION,
    _option("--landing", required=True, help="folder in which Parquet files arrive"),
    _option(
        "--every", help="such as '1 hour'; without it, stop when all files are read"
    ),
    _option(
        "--free-after",
        type=_minutes,
        help="minutes after which replaced output is removed",
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job."""
    job, schema = STREAMS[args.name]
    store = Store(spark, args.store)
    streaming_query = job(
        runner.read_file_stream(spark, args.landing, schema), store, every=args.every
    )
    while args.free_after is not None and not streaming_query.awaitTermination(60):
        store.free_superseded(args.free_after)
    streaming_query.awaitTermination()


@command(
    STORE_OPTION,
    _option("--jdbc-url", required=True),
    SINCE_OPTION,
    _option(
        "--mirror",
        action="store_true",
        help="also update and delete observations there",
    ),
)
def sync(spark: SparkSession, args: Namespace) -> str:
    """Sync missing rows in both directions between the store and a JDBC database."""
    store = Store(spark, args.store)
    database = Database(spark, args.jdbc_url)
    imported = relational.import_tables(store, database)
    exported = relational.export_new_rows(store, database, args.since)
    report = f"imported: {imported}, exported: {exported}"
    if args.mirror:
        updated, deleted = relational.mirror_changes(store, database)
        report += f", updated: {updated}, deleted: {deleted}"
    return report


@command(
    _option("name", choices=MODELS),
    INPUTS_OPTION,
    _option("--model", required=True),
    SINCE_OPTION,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it in a new folder."""
    observations_df = filter_by_time_range(
        read_input(spark, args.inputs, "weather_data"), args.since, None
    )
    MODELS[args.name].train(observations_df, args.model)


@command(
    _option("name", choices=MODELS),
    INPUTS_OPTION,
    _option("--model", required=True),
    SINCE_OPTION,
    OUTPUT_OPTION,
)
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score observations with a saved model."""
    observations_df = filter_by_time_range(
        read_input(spark, args.inputs, "weather_data"), args.since, None
    )
    return MODELS[args.name].score(observations_df, args.model)


@command(
    _option("name", choices=QUERIES, metavar="NAME", help="%(choices)s"),
    INPUTS_OPTION,
    NOW_OPTION,
    OUTPUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query without modifying the inputs."""
    return run_query(args.name, spark, args.inputs, _get_run_time(args))


@command(_option("statement"), STORE_OPTION, OUTPUT_OPTION)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL against the store's base tables and the two predefined views."""
    store = Store(spark, args.store)
    for name, table in BASE_TABLES.items():
        store.read(table).createOrReplaceTempView(name)
    views.define_views(store)
    return spark.sql(args.statement)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and report its result."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler, output=None)
        for add_option in options:
            add_option(subparser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        format_for_output(result).show(truncate=60)
    elif result:
        print(result)
