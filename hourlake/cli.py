"""Run the jobs and queries for hourly weather and air-quality data."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hourlake import schemas
from hourlake.catalog import all_queries, get_docstring_summary
from hourlake.feeds import FEEDS, WEATHER
from hourlake.plans.backfill import run_backfill
from hourlake.plans.daily import run_daily
from hourlake.plans.export import export_documents
from hourlake.plans.maintenance import compact_readings, migrate_versions
from hourlake.plans.quarantine import quarantine_files
from hourlake.plans.refresh import merge_documents, bootstrap_star
from hourlake.plans.star import Star, publish_scorecard
from hourlake.queries.star import past_facts
from hourlake.session import create_session
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.lake import Lake
from hourlake.sources.landing import Landing, LandingFolder, LandingTable
from hourlake.sources.table import Table
from hourlake.streaming.alerts import maintain_pressure_alerts
from hourlake.streaming.inferred import InferredTables
from hourlake.streaming.monitors import monitor_file_arrivals, track_readiness
from hourlake.streaming.revisions import maintain_current_readings, maintain_facts
from hourlake.streaming.tiles import maintain_district_tiles


def daily(spark: SparkSession, args: Namespace) -> None:
    """Load newly landed files and publish the facts and both dimensions."""
    run_daily(
        _build_landing_source(spark, args),
        _lake(spark, args),
        _read_profiles(spark, args),
        args.incremental,
    )


def infer(spark: SparkSession, args: Namespace) -> None:
    """Load newly landed files into raw and normalized tables whose fields follow the files."""
    tables = InferredTables(_lake(spark, args))
    tables.ingest(_build_landing_source(spark, args).stream())
    tables.normalize()


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Sort all landed files into an accepted table and a quarantine table."""
    quarantine_files(_build_landing_source(spark, args).read(), _lake(spark, args))


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Update the arrivals per hour and the table of fetch dates that have both feeds."""
    landing = _build_landing_source(spark, args)
    lake = _lake(spark, args)
    monitor_file_arrivals(landing.stream(), lake)
    track_readiness(landing.stream(), lake)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the documents of requested days and republish those days."""
    data = DataFolder(spark, args.data)
    if args.request:
        layout = "site_id long, start_date string, end_date string"
        requests = spark.createDataFrame(args.request, layout)
    else:
        requests = data.requests()
    run_backfill(
        requests, data.all_documents(), data.stored_if_any(), _lake(spark, args)
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge the documents into the published star, replacing only the days they change."""
    data = DataFolder(spark, args.data)
    lake = _lake(spark, args)
    if stored := data.stored_if_any():
        bootstrap_star(stored, lake)
    if args.change_feed:
        lake.changes.switch_on()
    merge_documents(data.all_documents(), lake)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Bring the star schema up to date with the stored readings and publish the scorecard."""
    lake = _lake(spark, args)
    bootstrap_star(
        DataFolder(spark, args.data).all_stored(), lake, _read_profiles(spark, args)
    )
    publish_scorecard(Star.of(lake), lake)


def follow_documents(spark: SparkSession, args: Namespace) -> None:
    """Apply new documents to each feed's current readings and to the live facts."""
    data = DataFolder(spark, args.data)
    lake = _lake(spark, args)
    streams = {
        feed: data.documents(feed).stream(args.files_per_batch) for feed in FEEDS
    }
    for feed in FEEDS:
        maintain_current_readings(streams[feed], feed, lake)
    maintain_facts(streams, lake)


def follow_hours(spark: SparkSession, args: Namespace) -> None:
    """Apply new rows of the history to the pressure alerts and the district tiles."""
    data = DataFolder(spark, args.data)
    lake = _lake(spark, args)
    hours = data.history.stream(args.files_per_batch)
    maintain_pressure_alerts(hours, lake)
    maintain_district_tiles(hours, data.sites(), lake)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write the readings that are still current and the list of superseded files."""
    compact_readings(DataFolder(spark, args.data).all_stored(), _lake(spark, args))


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Write weather tables in which the version has moved from the readings to the metadata."""
    weather = DataFolder(spark, args.data).stored(WEATHER)
    migrate_versions(weather, WEATHER, _lake(spark, args))


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the history as one JSON document per site and day."""
    export_documents(DataFolder(spark, args.data).hours(), _lake(spark, args))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def as_of(spark: SparkSession, args: Namespace) -> None:
    """Reproduce the facts as they stood at a past moment."""
    _write_or_show(past_facts(spark, args.data, args.moment), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the daily job's tables, such as gold_hourly_facts."""
    Lake(spark, args.data).register_views()
    _write_or_show(spark.sql(args.statement), args)


def site_and_dates(text: str) -> tuple[int, str, str]:
    site, start, end = text.split(",")
    return int(site), str(date.fromisoformat(start)), str(date.fromisoformat(end))


def _build_landing_source(spark: SparkSession, args: Namespace) -> Landing:
    if args.packed:
        return LandingTable(spark, args.landing, args.files_per_batch)
    folders = spark.read.parquet(args.site_folders) if args.site_folders else None
    return LandingFolder(
        spark,
        args.landing,
        args.files_per_batch,
        args.site_pattern,
        folders,
        args.only_site,
    )


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.output, args.site_buckets)


def _read_profiles(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        Table(spark, args.profiles, schemas.PROFILES).read() if args.profiles else None
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _shared_option(*names: str, **settings) -> ArgumentParser:
    """An argument that several commands share."""
    holder = ArgumentParser(add_help=False)
    holder.add_argument(*names, **settings)
    return holder


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hourlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(job: Callable, *options: ArgumentParser) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        summary = get_docstring_summary(job)
        command = commands.add_parser(
            name, parents=options, help=summary, description=summary
        )
        command.set_defaults(job=job)
        return command

    data = _shared_option(
        "data", help="a data folder, or the output folder of the daily job"
    )
    output = _shared_option(
        "output", help="the folder for the job's tables and progress"
    )
    output.add_argument(
        "--site-buckets", type=int, help="parts that a new folder's weeks have"
    )
    batching = _shared_option(
        "--files-per-batch", type=int, help="the most input files per micro-batch"
    )
    profiles = _shared_option(
        "--profiles", help="a Parquet table of user-defined threshold profiles"
    )
    save = _shared_option(
        "--save", help="a new folder for all rows; without it the first are shown"
    )
    landing = (
        _shared_option("landing", help="the folder tree in which JSON files land"),
        _shared_option(
            "--packed",
            action="store_true",
            help="the files are rows of a Parquet table",
        ),
        _shared_option(
            "--site-pattern",
            default=LandingFolder.site_pattern,
            help="finds a path's site",
        ),
        _shared_option(
            "--site-folders",
            help="a Parquet table of each folder below and its site_id",
        ),
        _shared_option(
            "--only-site", type=int, help="the site to which all files belong"
        ),
        batching,
    )

    add(daily, *landing, output, profiles).add_argument(
        "--incremental",
        action="store_true",
        help="rebuild only the days that gained readings",
    )
    for job in (infer, quarantine, monitor):
        add(job, *landing, output)
    add(backfill, data, output).add_argument(
        "--request",
        type=site_and_dates,
        action="append",
        metavar="SITE,START,END",
        help="a range of yyyy-MM-dd dates to serve instead of the folder's requests; repeatable",
    )
    add(dashboard, data, output, profiles)
    add(refresh, data, output).add_argument(
        "--change-feed",
        action="store_true",
        help="record the changes of this and later updates",
    )
    for job in (compact, migrate, export):
        add(job, data, output)
    for job in (follow_documents, follow_hours):
        add(job, data, output, batching)
    add(
        query,
        _shared_option("name", choices=all_queries(), metavar="NAME", help="see list"),
        data,
        save,
    )
    add(
        as_of,
        data,
        _shared_option("moment", type=datetime.fromisoformat, help="in UTC"),
        save,
    )
    add(sql, data, _shared_option("statement"), save)
    commands.add_parser("list", help="Show the ready-made queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:30} {get_docstring_summary(function)}")
        return
    try:
        args.job(create_session(f"hourlake {args.command}"), args)
    except AnalysisException as mistake:
        raise SystemExit(f"hourlake {args.command}: {mistake.getMessage()}") from None
