"""The end-to-end nightly job: stage the inputs, load the warehouse and update the fraud report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tillguard.plans.loading import load_warehouse
from tillguard.plans.presets import DOCUMENTED, Preset
from tillguard.plans.reporting import update_report
from tillguard.plans.staging import StageResult, stage_all
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.sources.drop_folder import DropFolder
from tillguard.sources.extracts import Source
from tillguard.sources.tables import Warehouse


@dataclass(frozen=True)
class NightlySummary:
    """Summary of one run: file staging outcomes, rows written per table and hits added per rule."""

    staging: StageResult
    rows_written: dict[str, int]
    hits: dict[str, int]


def run_nightly(
    spark: SparkSession,
    drop_folder: str,
    warehouse_location: str,
    run_date: date,
    source: Source,
    preset: Preset = DOCUMENTED,
    settings: RuleSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> NightlySummary:
    """Stage the pending files and the source tables, load the warehouse and update the fraud report.

    If a step fails, later steps do not run. The job is idempotent: rerunning it after a failure or a success
    neither loses nor duplicates rows.

    Args:
        source: where the bank's clients, accounts and cards are read from.
        strict: fail fast on a failed file or invalid row instead of quarantining it.
    """
    warehouse = Warehouse(spark, warehouse_location, strict)
    warehouse.create_tables()
    stage_result = stage_all(
        warehouse,
        DropFolder(spark, drop_folder),
        source,
        whole_snapshots=preset.versioned_terminals,
    )
    rows_written = load_warehouse(warehouse, preset)
    hit_counts = update_report(warehouse, run_date, preset, settings)
    return NightlySummary(stage_result, rows_written, hit_counts)
