"""Resumable end-to-end pipeline from landed files to validated marts.

Every stage is incremental: it compares its stored state with its input and reprocesses only what
changed. A new file affects only its own months and years, and the result always matches a full rebuild.
"""

import logging
import re
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.operators.frames import union_all
from beatlake.plans.clean import backfill
from beatlake.plans.convert import convert_changes, withdraw_converted
from beatlake.plans.lake import Lake
from beatlake.plans.models import MONTHLY_MART, build_models
from beatlake.plans.organize import organize_changes
from beatlake.plans.year_tables import load_years
from beatlake.session import run_concurrently
from beatlake.sources.cities import CITIES
from beatlake.sources.spec import Source
from beatlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS_TABLE = "check_results"


def run_all(
    lake: Lake,
    warehouse: Warehouse,
    run_id: str,
    sources: Sequence[Source] = CITIES,
    years: Collection[int] | None = None,
    strict: bool = False,
) -> list[str]:
    """Convert, organise and clean each city, then load the year tables and build the models.

    Each completed stage is checkpointed in the lake under ``run_id``. Reusing an ID resumes that
    run; a new ID ingests new and corrected files, and removes the records of deleted files.
    Returns the stages that were run.
    ``years`` selects the year tables to load, by default all years with data.
    """
    if not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(f"run id {run_id!r} may hold only letters, digits and _ . -")
    warehouse.attach_stored_tables()
    progress = _RunProgress(lake, warehouse, run_id)

    def process_source(source: Source) -> None:
        progress.run(
            f"convert-{source.slug}",
            lambda: convert_changes(lake, source, strict=strict),
        )
        progress.run(f"organize-{source.slug}", lambda: organize_changes(lake, source))
        progress.run(f"clean-{source.slug}", lambda: backfill(lake, source))

    def load_changed_years() -> None:
        load_years(lake, warehouse, sources, years, only_changed=True)

    run_concurrently(lake.spark, process_source, sources)
    progress.run("load-years", load_changed_years, tables=True)
    progress.run(
        "build-models", lambda: build_and_check(warehouse, sources), tables=True
    )
    return progress.stages_run


def add_exports(
    lake: Lake,
    warehouse: Warehouse,
    csv_paths: Collection[str],
    sources: Sequence[Source] = CITIES,
    years: Collection[int] | None = None,
    strict: bool = False,
) -> None:
    """Ingest landed export files or folders and propagate them to the marts.

    A corrected file replaces the records previously loaded from its path; an unchanged file is a
    no-op. If interrupted, call this again to resume.
    """
    apply_change = partial(convert_changes, strict=strict)
    _propagate_export_change(lake, warehouse, csv_paths, apply_change, sources, years)


def withdraw_exports(
    lake: Lake,
    warehouse: Warehouse,
    csv_paths: Collection[str],
    sources: Sequence[Source] = CITIES,
    years: Collection[int] | None = None,
) -> None:
    """Remove the exports' records from every stage, keeping those that other exports also contain.

    The landed files are left in place, and full runs skip them until they are redelivered. If
    interrupted, call this again to resume.
    """
    _propagate_export_change(
        lake, warehouse, csv_paths, withdraw_converted, sources, years
    )


def get_month_counts(
    lake: Lake, warehouse: Warehouse, sources: Sequence[Source]
) -> DataFrame:
    """Return counts per city and month from the organised zone (``records``) and the monthly ``mart``."""
    organized_df = union_all(
        lake.organized(source)
        .read()
        .select(F.lit(source.city).alias("city"), "yr", "zmonth")
        for source in sources
    )
    organized_counts = organized_df.groupBy(
        "city", "yr", F.col("zmonth").cast("int").alias("mon")
    ).count()
    mart_counts = warehouse.read(MONTHLY_MART).selectExpr(
        "city",
        "year(trunc_to_mon) AS yr",
        "month(trunc_to_mon) AS mon",
        "records AS mart",
    )
    return organized_counts.withColumnRenamed("count", "records").join(
        mart_counts, ["city", "yr", "mon"], "full"
    )


def _propagate_export_change(
    lake: Lake,
    warehouse: Warehouse,
    csv_paths: Collection[str],
    apply_change: Callable[[Lake, Source, list[str]], object],
    sources: Sequence[Source],
    years: Collection[int] | None,
) -> None:
    paths_by_source = {
        s: [p for p in csv_paths if f"{p}/".startswith(s.landing_prefix)]
        for s in sources
    }
    if unmatched_paths := set(csv_paths).difference(*paths_by_source.values()):
        raise ValueError(
            f"not in the landing folder of a city: {', '.join(sorted(unmatched_paths))}"
        )

    def process_source(source: Source) -> None:
        apply_change(lake, source, paths_by_source[source])
        organize_changes(lake, source)
        backfill(lake, source)

    warehouse.attach_stored_tables()
    affected_sources = [source for source in sources if paths_by_source[source]]
    run_concurrently(lake.spark, process_source, affected_sources)
    load_years(lake, warehouse, affected_sources, years, only_changed=True)
    build_and_check(warehouse, sources)


def build_and_check(
    warehouse: Warehouse, sources: Sequence[Source], test_run: bool = False
) -> bool:
    """Build all models, store the check results and log any failures. Return True if all passed."""
    results = build_models(warehouse, sources, test_run=test_run)
    warehouse.replace_table(CHECK_RESULTS_TABLE, results)
    failed_checks = warehouse.read(CHECK_RESULTS_TABLE).filter("NOT passed").collect()
    for row in failed_checks:
        log.warning(
            "%s.%s fails %s %d times",
            row.model,
            row.column_name,
            row.check_name,
            row.failures,
        )
    return not failed_checks


class _RunProgress:
    """Tracks a run's completed stages with checkpoint files."""

    def __init__(self, lake: Lake, warehouse: Warehouse, run_id: str):
        self._folder = lake.folder
        self._warehouse = warehouse
        self._run_id = run_id
        self.stages_run: list[str] = []

    def run(
        self, stage: str, stage_fn: Callable[[], object], tables: bool = False
    ) -> None:
        """Run the stage unless it has a checkpoint and all ``tables`` recorded in it still exist."""
        checkpoint_path = f"_runs/{self._run_id}/{stage}.json"
        has_checkpoint = self._folder.exists(checkpoint_path)
        if has_checkpoint and self._warehouse.stored_tables() >= set(
            self._folder.read_note(checkpoint_path)
        ):
            log.info("%s is already finished", stage)
            return
        stage_fn()
        self.stages_run.append(stage)
        if not has_checkpoint:
            self._folder.write_note(
                checkpoint_path,
                sorted(self._warehouse.stored_tables()) if tables else [],
            )
