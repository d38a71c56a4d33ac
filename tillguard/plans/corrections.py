"""Warehouse corrections between nightly runs: applying source table changes and backing out bad deliveries."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.operators.facts import build_blacklist_entries, unique_facts
from tillguard.operators.key_sets import KeySet
from tillguard.operators.keys import lookup_join
from tillguard.plans import loading, reporting, staging
from tillguard.plans.presets import DOCUMENTED
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.rules.rescoring import LastRun
from tillguard.scratch import materialize, step_with_scratch
from tillguard.session import run_concurrently
from tillguard.sources.extracts import Source
from tillguard.sources.feeds import FEEDS
from tillguard.sources.tables import WarehouseSnapshot, Warehouse, Write

log = logging.getLogger(__name__)

BACKED_OUT = "backed_out"
# Report metadata key that maps each in-progress back-out to the table versions from before it started.
_UNFINISHED_BACK_OUTS = "unfinished_back_outs"


def apply_source_changes(
    warehouse: Warehouse,
    source: Source,
    run_date: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Reload clients, accounts and cards, and report any resulting rule hits for past days.

    Only cards whose card, account or client record changed are rescored. Returns the number of rows added per rule.
    """
    staging.copy_source_tables(warehouse, source)
    loading.load_warehouse(warehouse, DOCUMENTED)
    return reporting.update_report(warehouse, run_date, DOCUMENTED, settings)


@step_with_scratch()
def back_out_delivery(
    warehouse: Warehouse, day: date, settings: RuleSettings = DEFAULT_SETTINGS
) -> dict[str, int]:
    """Roll back all three feeds' delivery for ``day`` from the facts, the terminal history and the report.

    The delivery's staged rows are quarantined. Transactions and blacklist entries also delivered on another day are
    reloaded from that copy. Remaining report rows keep their ids. Requires the ``DOCUMENTED`` preset, and is safe to
    rerun after an interruption or success. Returns the number of report rows ``removed`` and ``added``.
    """
    loading.check_load_mode(warehouse, unique=True)
    staging.roll_back_incomplete_attempt(warehouse)
    report = warehouse.table(schemas.FRAUD_REPORT)
    staging_specs = [feed.staging for feed in FEEDS]
    pending = {
        str(day): warehouse.as_it_is(
            [*staging_specs, *schemas.WAREHOUSE_TABLES]
        ).versions
    }
    pending |= report.notes.get(_UNFINISHED_BACK_OUTS, {})
    report.note({_UNFINISHED_BACK_OUTS: pending})
    snapshot = WarehouseSnapshot(warehouse, pending[str(day)])

    warehouse.write(
        *(
            write
            for spec in staging_specs
            for write in _build_quarantine_writes(snapshot, spec, day)
        )
    )
    steps = _back_out_transactions, _back_out_blacklist, loading.withdraw_snapshot
    run_concurrently(
        warehouse.spark, *(partial(step, warehouse, day) for step in steps)
    )

    prior = Bank.stored(snapshot, cut=False)
    facts = warehouse.table(schemas.FACT_TRANSACTIONS)
    removed = prior.facts.filter(f"create_dt = DATE '{day}'")
    added = facts.read(after=snapshot.versions[facts.spec.name])
    final_notes = {
        _UNFINISHED_BACK_OUTS: {
            key: versions for key, versions in pending.items() if key != str(day)
        }
    }
    last_run = LastRun(prior, materialize(removed.unionByName(added), "changed-facts"))
    counts = reporting.correct_report(warehouse, last_run, settings, final_notes)
    log.info("delivery of %s backed out: report rows %s", day, counts)
    return counts


def _build_quarantine_writes(
    snapshot: WarehouseSnapshot, spec: schemas.TableSpec, day: date
) -> list[Write]:
    day_filter = f"file_date = DATE '{day}'"
    rows = (
        snapshot.read(spec).filter(day_filter).withColumn("reason", F.lit(BACKED_OUT))
    )
    label = f"{BACKED_OUT}-{day}-{snapshot.versions[spec.name]}"
    return [
        Write(
            spec.quarantine,
            rows,
            label,
            replaces=f"{day_filter} AND reason != '{BACKED_OUT}'",
        ),
        Write(spec, rows.limit(0), replaces=day_filter),
    ]


def _back_out_transactions(warehouse: Warehouse, day: date) -> None:
    spec = schemas.FACT_TRANSACTIONS
    day_filter = f"create_dt = DATE '{day}'"
    ids = KeySet(
        warehouse.read(spec).filter(day_filter).select("transaction_id"),
        ["transaction_id"],
    )
    replacements = unique_facts(ids.matches(warehouse.read(schemas.STG_TRANSACTIONS)))
    warehouse.write(Write(spec, replacements, replaces=day_filter))


def _back_out_blacklist(warehouse: Warehouse, day: date) -> None:
    spec = schemas.FACT_BLACKLIST
    day_filter = f"effective_from = DATE '{day}'"
    entries = warehouse.read(spec).filter(day_filter).select(*spec.key)
    replacements = lookup_join(
        warehouse.read(schemas.STG_BLACKLIST),
        entries,
        spec.key,
        "left_semi",
        nulls_match=True,
    )
    warehouse.write(
        Write(spec, build_blacklist_entries(replacements), replaces=day_filter)
    )
