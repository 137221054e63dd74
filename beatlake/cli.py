"""Command-line interface with one subcommand per schedulable job.

Run it as ``python -m beatlake``, or pass ``beatlake/__main__.py`` to ``spark-submit``.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from beatlake.functions.paths import CONVERTED_PREFIX
from beatlake.named import get_named_queries
from beatlake.plans import (
    clean,
    compaction,
    convert,
    full_run,
    organize,
    refresh,
    year_tables,
)
from beatlake.plans.cases import CurrentCases
from beatlake.plans.lake import Lake
from beatlake.plans.restatement import MonthlyCounts
from beatlake.quality.quarantine import ValidatedLoad
from beatlake.session import build_session
from beatlake.sources import catalog, portal
from beatlake.sources.cities import ARVENPORT, CITIES
from beatlake.sources.lines import ExportLines
from beatlake.sources.registry import get_source
from beatlake.sources.spec import Source
from beatlake.storage.warehouse import Warehouse
from beatlake.streaming.ingest import start_ingest
from beatlake.streaming.running import StreamRun

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("beatlake").setLevel(logging.INFO)
    options.run(build_session(), options)


def _write_manifests(spark: SparkSession, options: Namespace) -> None:
    """Write each city's dataset manifest as CSV and JSON from saved portal pages."""
    catalog_df = portal.build_catalog_from_pages(spark.read.parquet(options.pages))
    catalog.store_catalog(catalog_df, options.output).groupBy("city").count().show()


def _plan_downloads(spark: SparkSession, options: Namespace) -> None:
    """Print the URL and landing path of each dataset in the manifests, for a downloader."""
    plan_df = catalog.plan_downloads(catalog.read_manifests(spark, options.manifests))
    for download in (
        plan_df.select("download_url", "csv_path").dropna().distinct().toLocalIterator()
    ):
        print(*download, sep="\t")


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Convert each of a city's landed CSV exports to a Parquet dataset."""
    lake = Lake(spark, options.lake)
    for export in convert.convert(
        lake, options.city, options.csv_path, options.output_prefix, options.strict
    ):
        print(export.file_path, "->", export.parquet_path or "no layout")


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Write a city's valid records as typed rows and quarantine invalid ones with a reason."""
    lake = Lake(spark, options.lake)
    sources = [options.city]
    loader = ValidatedLoad(spark, lake.folder / "validated", sources)
    loader.load(ExportLines(lake.landing.numbered_lines(sources), sources))
    loader.quarantined().groupBy("reason").count().show()


def _organize(spark: SparkSession, options: Namespace) -> None:
    """Partition a city's newly converted records by month."""
    files_per_month = options.files_per_month or options.city.files_per_month
    source = replace(options.city, files_per_month=files_per_month)
    print(organize.organize_changes(Lake(spark, options.lake), source, options.all))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream newly landed exports into the month partitions, replacing convert and organize."""
    lake = Lake(spark, options.lake)
    stream_run = StreamRun(
        lake.folder / f"_checkpoints/ingest/{options.city.slug}", options.interval
    )
    start_ingest(
        lake, options.city, stream_run, options.files_per_batch
    ).awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files in a city's organized month partitions."""
    partitions = Lake(spark, options.lake).organized(options.city)
    print("compacted:", *compaction.compact(partitions, options.rows_per_file))


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Clean one month partition for a city, skipping it if missing or partially written."""
    lake = Lake(spark, options.lake)
    cleaned = clean.clean_month(lake, options.city.city, options.year, options.month)
    print("cleaned" if cleaned else "skipped")


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Clean every new, changed or partially written month partition for a city."""
    print("cleaned:", *clean.backfill(Lake(spark, options.lake), options.city))


def _load_years(spark: SparkSession, options: Namespace) -> None:
    """Load the cleaned months into one partitioned warehouse table per city and year."""
    lake = Lake(spark, options.lake)
    warehouse = _warehouse(spark, options)
    print(
        "loaded:",
        *year_tables.load_years(lake, warehouse, options.cities, options.years),
    )


def _build_models(spark: SparkSession, options: Namespace) -> None:
    """Build the staging views and marts from the year tables, then run data quality checks."""
    warehouse = _warehouse(spark, options)
    full_run.build_and_check(warehouse, options.cities, test_run=not options.full)
    warehouse.read(full_run.CHECK_RESULTS_TABLE).show(truncate=False)


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline from landed files to validated marts; reuse a run ID to resume."""
    lake = Lake(spark, options.lake)
    warehouse = _warehouse(spark, options)
    stages = full_run.run_all(
        lake, warehouse, options.run_id, options.cities, options.years, options.strict
    )
    print("ran:", *stages)
    warehouse.read(full_run.CHECK_RESULTS_TABLE).show(truncate=False)


def _add_exports(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new or corrected exports into the marts, rebuilding only affected data."""
    lake = Lake(spark, options.lake)
    warehouse = _warehouse(spark, options)
    full_run.add_exports(
        lake,
        warehouse,
        options.csv_paths,
        options.cities,
        options.years,
        options.strict,
    )
    warehouse.read(full_run.CHECK_RESULTS_TABLE).show(truncate=False)


def _remove_exports(spark: SparkSession, options: Namespace) -> None:
    """Remove the given exports' records from the lake, year tables and marts."""
    lake = Lake(spark, options.lake)
    warehouse = _warehouse(spark, options)
    full_run.withdraw_exports(
        lake, warehouse, options.csv_paths, options.cities, options.years
    )
    warehouse.read(full_run.CHECK_RESULTS_TABLE).show(truncate=False)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Add a numbered delivery to a city's month partitions and refresh its monthly mart."""
    reports_df = spark.read.schema(options.city.schema).parquet(options.reports)
    lake = Lake(spark, options.lake)
    print(
        "refreshed:",
        *refresh.refresh_mart(lake, options.city, reports_df, options.delivery),
    )


def _merge_cases(spark: SparkSession, options: Namespace) -> None:
    """Upsert revised and late-arriving cases into Arvenport's current cases table."""
    cases = CurrentCases(Lake(spark, options.lake))
    reader = spark.read.schema(ARVENPORT.schema)
    if options.reports:
        cases.load(reader.parquet(options.reports))
    cases.merge(reader.parquet(options.updates))
    cases.table.read().groupBy("outcome").count().show()


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Merge revised cases and show which monthly counts by type changed."""
    counts = MonthlyCounts(Lake(spark, options.lake))
    reader = spark.read.schema(ARVENPORT.schema)
    if options.reports:
        counts.load(reader.parquet(options.reports))
    published_version = counts.table.latest_version()
    counts.restate(reader.parquet(options.updates))
    has_changed = "cases_before <> cases_after OR arrests_before <> arrests_after"
    counts.changes_since(published_version).filter(has_changed).orderBy(
        "trunc_to_mon", "type"
    ).show()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a data directory and show the first rows or write the full result."""
    result_df = get_named_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(spark: SparkSession, options: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30}", query.__doc__.splitlines()[0])


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.database, options.warehouse)
    warehouse.attach_stored_tables()
    return warehouse


def _parse_city(name: str) -> Source:
    try:
        return get_source(name)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _build_parser() -> ArgumentParser:
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", required=True, help="the lake's root, on shared storage"
    )
    city_parser = ArgumentParser(add_help=False, parents=[lake_parser])
    city_parser.add_argument(
        "city", type=_parse_city, help="a declared city, by name or slug"
    )
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the tables"
    )
    warehouse_parser.add_argument(
        "--database", default="incidents", help="their database in the catalog"
    )
    warehouse_parser.add_argument(
        "--cities", type=_parse_city, nargs="+", default=CITIES, metavar="CITY"
    )
    strict_parser = ArgumentParser(add_help=False)
    strict_parser.add_argument(
        "--strict", action="store_true", help="refuse files whose columns shift"
    )
    years_parser = ArgumentParser(add_help=False)
    years_parser.add_argument(
        "--years", type=int, nargs="+", help="load only these years into tables"
    )
    exports_parser = ArgumentParser(
        add_help=False, parents=[lake_parser, warehouse_parser, years_parser]
    )
    exports_parser.add_argument(
        "csv_paths", nargs="+", help="exports or folders, relative to the lake"
    )
    updates_parser = ArgumentParser(add_help=False, parents=[lake_parser])
    updates_parser.add_argument(
        "--updates", required=True, help="the revised cases, as Parquet"
    )
    updates_parser.add_argument(
        "--reports", help="the published cases, for the first run"
    )

    parser = ArgumentParser(
        prog="beatlake", description="Police incident reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        command = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("catalog", _write_manifests)
    command.add_argument("--pages", required=True, help="the saved pages, as Parquet")
    command.add_argument(
        "--output", required=True, help="the folder for csv/ and json/"
    )
    command = add_command("plan-downloads", _plan_downloads)
    command.add_argument("--manifests", required=True, help="a folder of CSV manifests")
    command = add_command("convert", _convert, city_parser, strict_parser)
    command.add_argument(
        "--csv-path", help="one export or a folder of them, relative to the lake"
    )
    command.add_argument("--output-prefix", default=CONVERTED_PREFIX)
    add_command("validate", _validate, city_parser)
    command = add_command("organize", _organize, city_parser)
    command.add_argument("--files-per-month", type=int)
    command.add_argument(
        "--all", action="store_true", help="rebuild the unchanged months too"
    )
    command = add_command("stream", _stream, city_parser)
    command.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int)
    command = add_command("compact", _compact, city_parser)
    command.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    command = add_command("clean", _clean, city_parser)
    command.add_argument("year", type=int)
    command.add_argument("month", help="two digits, as in 02")
    add_command("backfill", _backfill, city_parser)
    add_command("load-years", _load_years, lake_parser, warehouse_parser, years_parser)
    command = add_command("build-models", _build_models, warehouse_parser)
    command.add_argument(
        "--full", action="store_true", help="store whole marts, not 100 rows"
    )
    add_command(
        "run-all", _run_all, lake_parser, warehouse_parser, years_parser, strict_parser
    ).add_argument("run_id")
    add_command("add", _add_exports, exports_parser, strict_parser)
    add_command("withdraw", _remove_exports, exports_parser)
    command = add_command("refresh", _refresh, city_parser)
    command.add_argument(
        "delivery", type=int, help="a number that no other delivery has"
    )
    command.add_argument(
        "--reports", required=True, help="the delivery's typed rows, as Parquet"
    )
    add_command("merge-cases", _merge_cases, updates_parser)
    add_command("restate", _restate, updates_parser)
    command = add_command("query", _run_query)
    command.add_argument("name", choices=get_named_queries(), metavar="name")
    command.add_argument(
        "--data", required=True, help="the folder of typed Parquet tables"
    )
    command.add_argument("--output", help="a new folder for the result, as Parquet")
    add_command("queries", _list_queries)
    return parser
