"""Write the fraud report and incrementally maintain the current hits table as deliveries arrive."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.functions.times import to_business_day
from tillguard.operators.key_sets import KeySet
from tillguard.operators.keys import (
    lookup_join,
    repeat_rows,
    with_ids,
    null_safe_anti_join,
)
from tillguard.plans.presets import Preset
from tillguard.rules import documented
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import (
    DEFAULT_SETTINGS,
    RULE_CODES,
    RuleSettings,
    event_type,
)
from tillguard.rules.rescoring import LastRun, Scope, diff_rows, find_hits_in_scope
from tillguard.schemas import FRAUD_REPORT, TableSpec
from tillguard.scratch import materialize, materialize_with_metrics, step_with_scratch
from tillguard.sources.keyed import ChangeLogTable
from tillguard.sources.tables import (
    WHOLE_TABLE,
    WarehouseSnapshot,
    Table,
    Warehouse,
    Write,
)

log = logging.getLogger(__name__)

HIT_KEY = list(schemas.HIT_KEY_COLUMNS)
CURRENT_HITS = TableSpec(
    "rep_current_hits",
    schemas.HIT_KEY_COLUMNS
    | {"event_dt": "timestamp_ntz", "client_id": "string", "card_num": "string"},
    key=tuple(HIT_KEY),
)

# Table metadata keys describing the last run that wrote the table.
_EVALUATED_UNTIL = "judged_until"
_EVALUATED_VERSIONS = "judged_versions"
_EVALUATED_WITH = "judged_with"
_LAST_RUN = "last_run"


def is_reportable() -> Column:
    """Return a predicate for hits that have the event time and passport the report requires."""
    return F.expr("event_dt IS NOT NULL AND passport IS NOT NULL")


@step_with_scratch()
def write_report(
    warehouse: Warehouse,
    bank: Bank,
    run_date: date,
    preset: Preset,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Evaluate the rules on all facts, append the hits to the report and return counts per rule and in ``total``."""
    reported_df = warehouse.read(FRAUD_REPORT) if preset.report_once else None
    return _append(
        warehouse, preset.report_rows(bank, settings), run_date, reported_df, {}
    )


@step_with_scratch()
def update_report(
    warehouse: Warehouse,
    run_date: date,
    preset: Preset,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Run the equivalent of :func:`write_report` on the warehouse's tables, incrementally if the preset allows.

    With ``report_once``, evaluation is limited to the window around facts that are new or whose owner or terminal
    has changed since the last run. Detecting those changes reads the dimension versions used by that run.
    """
    if not preset.report_once:
        return write_report(
            warehouse, Bank.stored(warehouse), run_date, preset, settings
        )
    fact_table = warehouse.table(schemas.FACT_TRANSACTIONS)
    metadata = warehouse.table(FRAUD_REPORT).notes
    if metadata.get(_EVALUATED_WITH) == repr(settings):
        previous_bank = Bank.stored(
            WarehouseSnapshot(warehouse, metadata[_EVALUATED_VERSIONS]), cut=False
        )
        last_run = LastRun(
            previous_bank,
            fact_table.read(after=metadata[_EVALUATED_VERSIONS][fact_table.spec.name]),
        )
    else:
        last_run = None
    versions = warehouse.as_it_is(schemas.WAREHOUSE_TABLES).versions
    new_metadata = {_EVALUATED_VERSIONS: versions, _EVALUATED_WITH: repr(settings)}
    return _append_unreported_hits(
        warehouse,
        Bank.stored(warehouse, cut=last_run is None),
        last_run,
        run_date,
        settings,
        new_metadata,
    )


@step_with_scratch()
def extend_report(
    warehouse: Warehouse,
    bank: Bank,
    run_date: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Backfill one nightly run of the documented rules, using only deliveries up to ``run_date``.

    Call it in date order with the same bank and settings: each call evaluates only the changes since the previous one.
    """
    evaluated_until = _get_evaluated_until(warehouse.table(FRAUD_REPORT))
    bank_as_of = bank.as_of(run_date)
    last_run = LastRun.on(evaluated_until, bank_as_of) if evaluated_until else None
    return _append_unreported_hits(
        warehouse,
        bank_as_of,
        last_run,
        run_date,
        settings,
        {_EVALUATED_UNTIL: str(run_date)},
    )


@step_with_scratch()
def rescore(
    warehouse: Warehouse,
    bank: Bank,
    run_date: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the current hits table with deliveries up to ``run_date`` and return the changes.

    Unlike the report, this table also has hits deleted, e.g. when a late-arriving row breaks a probing chain. As with
    :func:`extend_report`, ``bank`` may gain later deliveries between calls but must not change otherwise.
    """
    table = ChangeLogTable(warehouse, CURRENT_HITS)
    evaluated_until = _get_evaluated_until(table.log)
    bank_as_of = bank.as_of(run_date)
    if evaluated_until and run_date < evaluated_until:
        raise ValueError(f"the hits already reflect deliveries up to {evaluated_until}")
    hits_df, scope = _hits_since(
        LastRun.on(evaluated_until, bank_as_of) if evaluated_until else None,
        bank_as_of,
        settings,
    )
    existing_df = table.read(scope.covered if scope else None)
    return table.merge(
        diff_rows(existing_df, hits_df, HIT_KEY), {_EVALUATED_UNTIL: str(run_date)}
    )


@step_with_scratch()
def correct_report(
    warehouse: Warehouse,
    baseline: LastRun,
    settings: RuleSettings,
    metadata: Mapping[str, Any],
) -> dict[str, int]:
    """Reconcile the report with the documented rules wherever the warehouse has changed since ``baseline``.

    Unlike a nightly run, this also deletes rows. Added rows get the last run's date, and a report that has
    never run stays empty. Returns the number of rows ``removed`` and ``added``.
    """
    report = warehouse.table(FRAUD_REPORT)
    bank = Bank.stored(warehouse, cut=False)
    if _LAST_RUN not in report.notes:
        report.note(metadata)
        return {"removed": 0, "added": 0}
    baseline, bank = baseline.sharing_holders(bank)
    scope = Scope(baseline.touched_facts(bank), settings.reach)
    hits_df = materialize(
        _report_rows(find_hits_in_scope(scope, bank, settings)), "hits"
    )
    events_df = bank.facts.filter(scope.includes("transaction_day")).withColumnRenamed(
        "transaction_date", "event_dt"
    )
    rescored_ids_df = (
        scope.covered(events_df)
        .select("transaction_id")
        .union(baseline.new_facts.select("transaction_id"))
    )
    rescored_keys = KeySet(rescored_ids_df.distinct(), ["transaction_id"])

    existing_df = materialize(rescored_keys.matches(report.read()), "stored-hits")
    row_count = F.count("*")
    stale_hits_df, removed_metrics = materialize_with_metrics(
        null_safe_anti_join(existing_df, hits_df, hits_df.columns),
        "undone",
        removed=row_count,
    )
    new_hits_df = null_safe_anti_join(
        hits_df.filter(is_reportable()), existing_df, hits_df.columns
    )
    new_hits_df, added_metrics = materialize_with_metrics(
        new_hits_df, "new-hits", added=row_count
    )
    new_hits_df = with_ids(new_hits_df, report.last_id).withColumn(
        "report_dt", F.lit(date.fromisoformat(report.notes[_LAST_RUN]))
    )
    if removed_metrics["removed"]:
        write_args = (
            lookup_join(
                report.read(), stale_hits_df.select("id"), "id", "left_anti"
            ).unionByName(new_hits_df),
            WHOLE_TABLE,
        )
    else:
        write_args = new_hits_df, None
    unreportable_df = lookup_join(
        warehouse.read(schemas.UNREPORTABLE_HITS),
        rescored_keys.keys,
        "transaction_id",
        "left_anti",
    )
    warehouse.write(
        Write(
            schemas.UNREPORTABLE_HITS,
            unreportable_df.unionByName(_unreportable_hits(hits_df)),
            WHOLE_TABLE,
        ),
        Write(FRAUD_REPORT, *write_args, metadata),
    )
    return removed_metrics | added_metrics


def _get_evaluated_until(table: Table) -> date | None:
    day = table.notes.get(_EVALUATED_UNTIL)
    return date.fromisoformat(day) if day else None


def _hits_since(
    last_run: LastRun | None, bank: Bank, settings: RuleSettings
) -> tuple[DataFrame, Scope | None]:
    """Return the hits that may have changed since the last run, with their scope; all hits if there was no run."""
    if last_run is None:
        return (
            documented.hits(documented.judge(bank.screened(settings.reach), settings)),
            None,
        )
    scope = Scope(last_run.touched_facts(bank), settings.reach)
    return find_hits_in_scope(scope, bank, settings), scope


def _report_rows(hits_df: DataFrame) -> DataFrame:
    return hits_df.withColumn("event_type", event_type()).select(
        *HIT_KEY, *schemas.REPORT_COLUMNS
    )


def _append_unreported_hits(
    warehouse: Warehouse,
    bank: Bank,
    last_run: LastRun | None,
    run_date: date,
    settings: RuleSettings,
    metadata: Mapping[str, Any],
) -> dict[str, int]:
    hits_df, scope = _hits_since(last_run, bank, settings)
    reported_df = warehouse.read(FRAUD_REPORT).filter(
        scope.includes(to_business_day("event_dt")) if scope else "true"
    )
    return _append(warehouse, _report_rows(hits_df), run_date, reported_df, metadata)


def _append(
    warehouse: Warehouse,
    hits_df: DataFrame,
    run_date: date,
    reported_df: DataFrame | None,
    metadata: Mapping[str, Any],
) -> dict[str, int]:
    """Append the hits not in ``reported_df``. If it is None, a rerun overwrites the rows written for the same date."""
    if reported_df is not None:
        unreportable_df = warehouse.read(schemas.UNREPORTABLE_HITS).select(
            *HIT_KEY, F.lit(False).alias("reportable")
        )
        processed_df = reported_df.select(
            *HIT_KEY, F.lit(True).alias("reportable")
        ).union(unreportable_df)
        hits_df = hits_df.withColumn("reportable", is_reportable()).join(
            processed_df, [*HIT_KEY, "reportable"], "left_anti"
        )
    if "times" not in hits_df.columns:
        hits_df = hits_df.withColumn("times", F.lit(1))
    rule_count_aggs = {
        code: F.coalesce(
            F.sum(
                F.when(is_reportable() & (F.col("rule_code") == code), F.col("times"))
            ),
            F.lit(0),
        )
        for code in RULE_CODES
    }
    hits_df, counts = materialize_with_metrics(
        hits_df, "hits", most=F.max("times"), **rule_count_aggs
    )
    hits_df = repeat_rows(hits_df, "times", counts.pop("most") or 0)

    report_df = with_ids(
        hits_df.filter(is_reportable()), warehouse.table(FRAUD_REPORT).last_id
    )
    label = str(run_date) if reported_df is None else None
    warehouse.write(
        Write(
            schemas.UNREPORTABLE_HITS,
            _unreportable_hits(hits_df),
            label,
            is_finding=True,
        ),
        Write(
            FRAUD_REPORT,
            report_df.withColumn("report_dt", F.lit(run_date)),
            label,
            {**metadata, _LAST_RUN: str(run_date)},
        ),
    )
    counts["total"] = sum(counts.values())
    log.info("report of %s: hits added %s", run_date, counts)
    return counts


def _unreportable_hits(hits_df: DataFrame) -> DataFrame:
    return hits_df.filter(~is_reportable()).withColumn(
        "reason", F.expr("nvl2(event_dt, 'no_passport', 'no_time')")
    )
