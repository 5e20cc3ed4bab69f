"""Run the jobs on a lake: one folder that holds downloads, daily ticks, archives and the records about them."""

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickledger.errors import AmbiguousInputError, MissingInputError, TickLedgerError
from tickledger.jobs import archives as archive_jobs
from tickledger.jobs import ingest as ingest_jobs
from tickledger.jobs import repairs
from tickledger.jobs.calendar import publish_calendar, read_calendar
from tickledger.jobs.records import import_records
from tickledger.jobs.stages import (
    events_table,
    refresh_stages,
    run_stages,
    second_bars_table,
)
from tickledger.limits import POINTS_PER_UNIT, QuoteLimits
from tickledger.operators import archives
from tickledger.operators.calendar import (
    generate_federal_holidays,
    explode_requested_days,
)
from tickledger.operators.decoding import for_all_cores, still_needed
from tickledger.operators.history import status_count_aggs, parse_manifest_fields
from tickledger.operators.keyed import filter_by_days, filter_by_date_range
from tickledger.schemas import (
    DAY_KEY,
    HOUR_BLOBS_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    QUOTE_COLUMNS,
)
from tickledger.session import build_session
from tickledger.sources.day_store import tick_sort_order
from tickledger.sources.feed import Feed, build_hourly_paths, download_hours
from tickledger.sources.folders import Folder
from tickledger.sources.lake import Lake
from tickledger.sources.named_files import (
    ArchiveSearch,
    export_daily_files,
    read_archives,
    read_daily_files,
)
from tickledger.sources.tables import read_parquet, require_non_empty
from tickledger.streaming.records import IncrementalIngest
from tickledger.streaming.runner import watch_folder

Arguments = argparse.Namespace

# All federal holidays but Juneteenth have had their present rules since 1986, and no tick history is older.
CALENDAR_SPAN = dt.date(1986, 1, 1), dt.date(2099, 12, 31)
_SECONDS_BETWEEN_RELEASES = 3_600


def calendar(lake: Lake, args: Arguments) -> None:
    """Build, check and publish the calendar that the other jobs validate against."""
    spark = lake.root.spark
    if args.holidays:
        holidays = spark.read.schema(INPUT_TABLE_SCHEMAS["holiday_dates"]).parquet(
            args.holidays
        )
    else:
        years = spark.createDataFrame(
            [(args.first.year, args.last.year)], "first_year int, last_year int"
        )
        holidays = generate_federal_holidays(years)
    print(
        f"{publish_calendar(holidays, lake.calendar, args.first, args.last).count()} days"
    )


def fetch(lake: Lake, args: Arguments) -> None:
    """Download the hourly files of some symbols and days into the lake."""
    feed = Feed(
        args.feed_url,
        args.connections,
        args.attempts,
        wait_between_hours=args.wait_between_hours,
    )
    hours = build_hourly_paths(_get_requested_days(lake, args))
    if args.missing_only and lake.landing.exists():
        hours = still_needed(hours, _read_downloads(lake))
    landed = download_hours(hours, feed, lake.landing)
    print(
        "{} of {} hours landed".format(
            *landed.selectExpr("count(content)", "count(*)").first()
        )
    )


def ingest(lake: Lake, args: Arguments) -> None:
    """Decode, clean, validate and store downloaded days, and update manifest and report."""
    inputs = (
        _get_requested_days(lake, args),
        _read_downloads(lake),
        read_calendar(lake.calendar),
    )
    if args.retire_days:
        archived = ingest_jobs.ingest_and_archive(
            *inputs, lake, _build_ingest_options(args), retire_days=True
        )
        print(f"{archived.count()} ticks are archived")
    elif args.archive:
        days = ingest_jobs.ingest_and_extend(*inputs, lake, _build_ingest_options(args))
        _require_passed_audit(lake)
        print(
            f"{days.selectExpr('zeroifnull(sum(rows))').first()[0]} ticks are archived"
        )
    else:
        print(ingest_jobs.ingest_days(*inputs, lake, _build_ingest_options(args)))


def follow(lake: Lake, args: Arguments) -> None:
    """Ingest whatever has been downloaded since the last call; with --every, keep doing so and release hourly."""
    job = IncrementalIngest(
        lake.root, read_calendar(lake.calendar), _build_ingest_options(args)
    )
    stream = watch_folder(_get_landing_folder(lake), HOUR_BLOBS_SCHEMA)
    job.catch_up(stream).agg(*status_count_aggs()).show()
    while args.every:
        query = job.start(stream, args.every)
        query.awaitTermination(_SECONDS_BETWEEN_RELEASES)
        query.stop()
        job.catch_up(stream).agg(*status_count_aggs()).show()


def rebuild(lake: Lake, args: Arguments) -> None:
    """Make archives, manifest and report anew from the daily ticks."""
    ticks = _read_ticks(lake, args)
    days = read_calendar(lake.calendar)
    print(
        archive_jobs.rebuild(
            ticks, days, lake, _build_quote_limits(args), fill_gaps=not args.files_only
        )
    )


def audit(lake: Lake, args: Arguments) -> None:
    """Count the archives against the daily ticks, and refresh the records of the symbols that agree."""
    ticks = _read_ticks_for_archives(lake, args)
    archive = _read_archive(lake, args)
    archive_jobs.audit(
        ticks, archive, read_calendar(lake.calendar), lake, _build_quote_limits(args)
    )
    _require_passed_audit(lake)
    print("All archives match")


def compact(lake: Lake, args: Arguments) -> None:
    """Copy the daily ticks, uncleaned, into one archive per symbol."""
    written = archive_jobs.compact(_read_ticks(lake, args), lake.archives)
    print(
        "{} archives, {} rows".format(
            *written.selectExpr("count(*)", "sum(rows)").first()
        )
    )


def merge(lake: Lake, args: Arguments) -> None:
    """Publish archives in which each of the daily files replaces its day."""
    ticks = _read_ticks_for_archives(lake, args)
    written = archive_jobs.merge_days(
        _read_archive(lake, args), ticks, lake.archives, lake.untimed
    )
    print(
        "{} days, {} rows".format(*written.selectExpr("count(*)", "sum(rows)").first())
    )


def repair(lake: Lake, args: Arguments) -> None:
    """Fill the missing hours of the lake's days from downloads or from archives. Rebuild afterwards."""
    if args.source == "archives":
        print(
            f"{repairs.backfill(lake.days.read(), _read_archive(lake, args), lake.days).count()} ticks recovered"
        )
        return
    inputs = lake.days.read(), _read_downloads(lake), read_calendar(lake.calendar)
    print(
        f"{repairs.reload_hours(*inputs, lake.days, _build_ingest_options(args)).count()} hours reloaded"
    )


def split(lake: Lake, args: Arguments) -> None:
    """Write the archives back into the lake's daily ticks."""
    written = archive_jobs.split(_read_archive(lake, args), lake.days, lake.untimed)
    print(
        "{} days, {} rows".format(
            *written.selectExpr("count(date)", "sum(rows)").first()
        )
    )


def splice(lake: Lake, args: Arguments) -> None:
    """Put one missing day into the archives and append the newer days."""
    cutoff = dt.datetime.combine(
        args.cutoff or args.gap_day + dt.timedelta(days=1), dt.time(), dt.UTC
    )
    plan = archives.Splice(args.gap_day, cutoff, args.extension_from)
    gap = _open_archive_files(lake, args.gap_file) if args.gap_file else None
    print(
        archive_jobs.splice(
            _read_archive(lake, args),
            _read_ticks_for_archives(lake, args),
            plan,
            lake.archives,
            gap,
        )
    )


def show(lake: Lake, args: Arguments) -> None:
    """Print the first, the last or some random rows of a symbol's archive."""
    if args.archive_file:
        archive = _read_archive(lake, args).filter(col("symbol") == args.symbol)
    elif args.archive_files:
        archive = read_archives(
            {args.symbol: _build_archive_search(lake, args).find(args.symbol)}
        )
    elif args.seed is None:
        archive = lake.archives.read_ends(args.symbol, args.rows)
    else:
        archive = lake.archives.read(
            lake.archives.catalog().filter(col("symbol") == args.symbol)
        )
    if args.seed is not None:
        rows = archives.sample(archive, args.rows, args.seed)
    else:
        rows = (archives.tail if args.tail else archives.head)(archive, args.rows)
    rows.orderBy("position").select("archive_row_id", *QUOTE_COLUMNS).show(
        args.rows, truncate=False
    )


def status(lake: Lake, args: Arguments) -> None:
    """Print the days of each status, and the latest days that need attention."""
    manifest = parse_manifest_fields(lake.manifest.read())
    manifest.agg(*status_count_aggs()).show()
    troubled = manifest.filter("status IS DISTINCT FROM 'ok'").orderBy(
        manifest.date.desc(), "symbol"
    )
    troubled.select(*DAY_KEY, "rows", "missing_hours", "status", "warnings").show(
        args.rows, truncate=False
    )


def stages(lake: Lake, args: Arguments) -> None:
    """Turn the lake's daily ticks into per-second bars and events. Without --run, only check the folders."""
    report = run_stages(
        lake.days.root,
        lake.seconds,
        lake.events,
        _build_quote_limits(args),
        dry_run=not args.run,
    )
    print(
        ", ".join(
            f"{name}: {'found' if found else 'absent'}"
            for name, found in report.folders_exist.items()
        )
    )
    if report.account is not None:
        report.account.groupBy().sum().show()


def refresh(lake: Lake, args: Arguments) -> None:
    """Bring the stored bars and events up to date with the downloads of some days, and count the changed events."""
    days = _get_requested_days(lake, args)
    tables = (second_bars_table(lake.seconds), events_table(lake.events))
    blobs = filter_by_days(
        filter_by_date_range(_read_downloads(lake), days), days, "blob_id"
    )
    refresh_stages(blobs, *tables, _build_ingest_options(args)).groupBy(
        "event_type", "change"
    ).count().show()


def adopt(lake: Lake, args: Arguments) -> None:
    """Take over a symbol's existing manifest and report, CSV files without a symbol column."""
    manifest, report = (
        Folder(lake.root.spark, path) for path in (args.manifest, args.report)
    )
    import_records(lake, args.symbol, manifest, report)


def export(lake: Lake, args: Arguments) -> None:
    """Write the lake's daily ticks as one named file per symbol and day."""
    print(
        f"{export_daily_files(lake.days.read(), Folder(lake.root.spark, args.to), tick_sort_order())} files"
    )


def _get_requested_days(lake: Lake, args: Arguments) -> DataFrame:
    requests = [(symbol, args.start, args.end) for symbol in args.symbols]
    return explode_requested_days(
        lake.root.spark.createDataFrame(
            requests, "symbol string, start_date date, end_date date"
        )
    )


def _get_landing_folder(lake: Lake) -> Folder:
    if not any(name.startswith("date=") for name in lake.landing.names()):
        raise MissingInputError(f"Nothing has been fetched into {lake.landing.path}")
    return lake.landing


def _read_downloads(lake: Lake) -> DataFrame:
    return for_all_cores(read_parquet(_get_landing_folder(lake), HOUR_BLOBS_SCHEMA))


def _read_ticks(lake: Lake, args: Arguments) -> DataFrame:
    return (
        read_daily_files(Folder(lake.root.spark, args.daily_files))
        if args.daily_files
        else lake.days.read()
    )


def _read_ticks_for_archives(lake: Lake, args: Arguments) -> DataFrame:
    """Archives from outside the lake concern only their own symbols."""
    ticks = _read_ticks(lake, args)
    symbols = (
        dict(args.archive_file or ())
        or args.archive_files
        and _build_archive_search(lake, args).find_all()
    )
    return ticks.filter(col("symbol").isin(list(symbols))) if symbols else ticks


def _read_archive(lake: Lake, args: Arguments) -> DataFrame:
    if args.archive_file:
        return _open_archive_files(lake, args.archive_file)
    if args.archive_files:
        return read_archives(_build_archive_search(lake, args).find_all())
    return require_non_empty(
        lake.archives.read(), f"archives in {lake.archives.root.path}"
    )


def _build_archive_search(lake: Lake, args: Arguments) -> ArchiveSearch:
    return ArchiveSearch(Folder(lake.root.spark, args.archive_files))


def _open_archive_files(lake: Lake, pairs: Sequence[Sequence[str]]) -> DataFrame:
    if len(dict(pairs)) < len(pairs):
        raise AmbiguousInputError("A symbol can have only one file")
    return read_archives(
        {symbol: Folder(lake.root.spark, path) for symbol, path in pairs}
    )


def _require_passed_audit(lake: Lake) -> None:
    if failures := lake.failed_audits.read().count():
        raise TickLedgerError(
            f"{failures} symbols failed; see {lake.failed_audits.root.path}"
        )


def _build_quote_limits(args: Arguments) -> QuoteLimits:
    return QuoteLimits(
        **{field.name: getattr(args, field.name) for field in fields(QuoteLimits)}
    )


def _build_ingest_options(args: Arguments) -> ingest_jobs.IngestOptions:
    return ingest_jobs.IngestOptions(
        _build_quote_limits(args),
        args.price_scale,
        args.ask_volume_first,
        args.retract_issues,
    )


def _build_parser() -> argparse.ArgumentParser:
    day = dt.date.fromisoformat
    days, limits, decoding, dailies, archived = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    days.add_argument("--symbols", nargs="+", required=True)
    days.add_argument("--start", type=day, required=True)
    days.add_argument("--end", type=day, required=True, help="the last day, included")
    for field in fields(QuoteLimits):
        limits.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )
    decoding.add_argument(
        "--price-scale",
        type=float,
        default=POINTS_PER_UNIT,
        help="points per unit of price",
    )
    decoding.add_argument(
        "--ask-volume-first",
        action="store_true",
        help="name the volumes as the feed does",
    )
    dailies.add_argument(
        "--daily-files",
        help="a folder of named daily files to read instead of the lake's days",
    )
    by_path = {"nargs": 2, "action": "append", "metavar": ("SYMBOL", "PATH")}
    outside = archived.add_mutually_exclusive_group()
    outside.add_argument(
        "--archive-files",
        help="a folder with one archive per symbol, to read instead of the lake's",
    )
    outside.add_argument(
        "--archive-file",
        help="an archive of any name, to read instead of the lake's",
        **by_path,
    )

    parser = argparse.ArgumentParser(prog="tickledger", description=__doc__)
    parser.add_argument("lake", help="the lake's folder")
    parser.set_defaults(retract_issues=False)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        run: Callable[[Lake, Arguments], None], *shared: argparse.ArgumentParser
    ) -> Callable:
        options = commands.add_parser(
            run.__name__, parents=shared, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(job=run)
        return options.add_argument

    option = command(calendar)
    option(
        "--holidays",
        help="a Parquet table of date and holiday_name; US federal holidays by default",
    )
    option("--first", type=day, default=CALENDAR_SPAN[0])
    option("--last", type=day, default=CALENDAR_SPAN[1])
    option = command(fetch, days)
    option("--feed-url", required=True)
    option(
        "--missing-only",
        action="store_true",
        help="skip hours that already have a readable body",
    )
    option("--connections", type=int, default=Feed.connections)
    option("--attempts", type=int, default=Feed.attempts)
    option("--wait-between-hours", type=float, default=Feed.wait_between_hours)
    option = command(ingest, days, limits, decoding)
    option(
        "--archive",
        action="store_true",
        help="also combine all stored days of the symbols into archives",
    )
    option(
        "--retire-days",
        action="store_true",
        help="add the days to the archives and keep no daily files",
    )
    option(
        "--retract-issues",
        action="store_true",
        help="drop reported issues that no longer fire",
    )
    option = command(follow, limits, decoding)
    option("--every", help="an interval such as '1 minute'")
    option(
        "--keep-issues",
        action="store_false",
        dest="retract_issues",
        help="keep issues since repaired",
    )
    option = command(rebuild, dailies, limits)
    option("--files-only", action="store_true", help="give absent days no manifest row")
    command(audit, dailies, archived, limits)
    command(compact, dailies)
    command(merge, dailies, archived)
    option = command(repair, archived, limits, decoding)
    option("source", choices=["downloads", "archives"])
    command(split, archived)
    option = command(splice, dailies, archived)
    option("--gap-day", type=day, required=True)
    option(
        "--cutoff",
        type=day,
        help="the gap goes before this day; by default the day after it",
    )
    option(
        "--gap-file",
        help="take the gap from this file and not from the daily ticks",
        **by_path,
    )
    option("--extension-from", type=day, required=True)
    option = command(show, archived)
    option("symbol")
    option("--rows", type=int, default=12)
    option("--tail", action="store_true")
    option("--seed", type=int, help="draw a random sample")
    option = command(status)
    option("--rows", type=int, default=20)
    option = command(stages, limits)
    option("--run", action="store_true")
    command(refresh, days, limits, decoding)
    option = command(adopt)
    option("symbol")
    option("--manifest", required=True)
    option("--report", required=True)
    option = command(export)
    option("--to", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if it refused its input or failed one of its checks."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.job(Lake(Folder(build_session(), args.lake)), args)
    except TickLedgerError as error:
        print(f"tickledger: {error}", file=sys.stderr)
        return 1
    return 0
