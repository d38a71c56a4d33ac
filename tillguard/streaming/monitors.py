"""Monitors: incremental steps that each update one result table from the facts loaded so far.

Each result table commits the processed fact table version together with its rows. A monitor can
therefore be stopped, rerun or added later, and always processes exactly the outstanding data.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.analytics.activity import BURST_WINDOW, find_busy_periods
from tillguard.functions.times import to_business_day, to_interval
from tillguard.operators.dimensions import with_owner
from tillguard.operators.keys import lookup_join
from tillguard.operators.timelines import plan_card_timelines
from tillguard.plans.reporting import is_reportable
from tillguard.rules import definitions as rule
from tillguard.rules import documented
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.rules.rescoring import Scope, diff_rows
from tillguard.schemas import FACT_BLACKLIST, FACT_TRANSACTIONS, TableSpec
from tillguard.scratch import materialize, step_with_scratch
from tillguard.sources.keyed import ChangeLogTable
from tillguard.sources.tables import Warehouse, Write

_EVENT_COLUMNS = {
    "transaction_id": "string",
    "card_num": "string",
    "event_dt": "timestamp_ntz",
}

DOCUMENT_ALERTS = TableSpec(
    "alert_documents",
    {
        "transaction_id": "string",
        "reason": "string",
        "event_dt": "timestamp_ntz",
        "client_id": "string",
    },
)
BLACKLIST_ALERTS = TableSpec(
    "alert_blacklist",
    {
        "transaction_id": "string",
        "event_dt": "timestamp_ntz",
        "client_id": "string",
        "passport": "string",
    },
)
CITY_ALERTS = TableSpec(
    "alert_city_changes", _EVENT_COLUMNS | {"city": "string"}, key=("transaction_id",)
)
PROBING_ALERTS = TableSpec(
    "alert_probing",
    _EVENT_COLUMNS | {"final_amount": "decimal(18,2)"},
    key=("transaction_id",),
)
CARD_BURSTS = TableSpec(
    "alert_card_bursts",
    {
        "card_num": "string",
        "window_start": "timestamp_ntz",
        "operations": "bigint",
        "declines": "bigint",
    },
    key=("card_num", "window_start"),
)
LIVE_REPORT = TableSpec(
    "rep_fraud_live",
    schemas.HIT_KEY_COLUMNS | schemas.REPORT_COLUMNS | {"card_num": "string"},
    key=tuple(schemas.HIT_KEY_COLUMNS),
)


def alert_on_documents(warehouse: Warehouse, owners: DataFrame) -> None:
    """Alert on each new transaction where the owner's passport has expired or the card's contract is invalid."""
    if batch := warehouse.backlog(FACT_TRANSACTIONS, DOCUMENT_ALERTS):
        reasons = F.array(
            F.when(rule.passport_expired(to_business_day()), "passport_expired"),
            F.when(rule.contract_invalid(to_business_day()), "contract_invalid"),
        )
        enriched_facts = with_owner(
            batch.rows.filter("transaction_date IS NOT NULL"), owners
        )
        alerts = enriched_facts.withColumn("reason", F.explode(reasons)).filter(
            "reason IS NOT NULL"
        )
        warehouse.write(Write(DOCUMENT_ALERTS, _as_events(alerts), notes=batch.notes))


def alert_on_blacklist(warehouse: Warehouse, owners: DataFrame) -> None:
    """Alert on each transaction made with a blacklisted passport, even if the blacklist entry arrives later."""
    facts = warehouse.table(FACT_TRANSACTIONS)
    blacklist = warehouse.table(FACT_BLACKLIST)
    facts_offset, blacklist_offset = (
        warehouse.progress(table.spec, BLACKLIST_ALERTS) for table in (facts, blacklist)
    )
    versions = {table.spec.name: table.version for table in (facts, blacklist)}
    if list(versions.values()) == [facts_offset, blacklist_offset]:
        return
    blacklisted = rule.with_blacklist_start_date(owners, blacklist.read()).filter(
        "listed_from IS NOT NULL"
    )
    alerts = with_owner(facts.read(after=facts_offset), blacklisted)
    if facts_offset:
        # Backfill alerts for processed transactions that new entries bring within a passport's blacklist period.
        old_starts = (
            blacklist.read(until=blacklist_offset)
            .groupBy("passport")
            .agg(F.min("entry_dt").alias("alerted_from"))
        )
        changed_owners = lookup_join(
            blacklisted, old_starts, "passport", "left"
        ).filter("NOT listed_from <=> alerted_from")
        in_backfill_range = (
            F.col("transaction_day")
            >= changed_owners.agg(F.min("listed_from")).scalar()
        )
        processed_facts = with_owner(
            facts.read(until=facts_offset).filter(in_backfill_range), changed_owners
        )
        backfill_candidates = processed_facts.filter(
            "alerted_from IS NULL OR transaction_day < alerted_from"
        )
        alerts = alerts.unionByName(backfill_candidates.drop("alerted_from"))
    warehouse.write(
        Write(
            BLACKLIST_ALERTS,
            _as_events(alerts.filter(rule.blacklisted(to_business_day()))),
            notes=versions,
        )
    )


def alert_on_city_changes(
    warehouse: Warehouse,
    terminal_history: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> None:
    """Alert on each transaction that follows a use of the same card in another city, regardless of arrival order."""

    def find_hits(facts: DataFrame) -> DataFrame:
        return _as_events(
            documented.city_change(
                facts, terminal_history, plan_card_timelines(facts), settings
            )
        )

    _rescore_incrementally(warehouse, CITY_ALERTS, find_hits, settings.city_window)


def alert_on_probing(
    warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> None:
    """Alert on each successful transaction ending a probing chain; retract the alert if late data breaks the chain."""

    def find_hits(facts: DataFrame) -> DataFrame:
        return _as_events(
            documented.probing_chain(facts, plan_card_timelines(facts), settings)
        )

    _rescore_incrementally(
        warehouse, PROBING_ALERTS, find_hits, settings.probing_window
    )


def update_live_report(
    warehouse: Warehouse, bank: Bank, settings: RuleSettings = DEFAULT_SETTINGS
) -> None:
    """Update the live report to match a full run of the documented rules. The facts in ``bank`` are ignored."""

    def find_hits(facts: DataFrame) -> DataFrame:
        scored = documented.judge(
            bank.with_facts(facts).screened(settings.reach), settings
        )
        return documented.hits(scored).withColumn("event_type", rule.event_type())

    _rescore_incrementally(
        warehouse,
        LIVE_REPORT,
        find_hits,
        settings.reach,
        partial(_quarantine_unreportable, warehouse),
    )


@step_with_scratch()
def count_bursts(
    warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> None:
    """Recompute the counts for each sliding window with a new transaction, and upsert windows that contain a burst."""
    if not (batch := warehouse.backlog(FACT_TRANSACTIONS, CARD_BURSTS)):
        return
    if warehouse.progress(FACT_TRANSACTIONS, CARD_BURSTS):
        scope = Scope(batch.rows, BURST_WINDOW)
        bursts = find_busy_periods(
            scope.context(warehouse.read(FACT_TRANSACTIONS)), settings=settings
        )
        window_end_inclusive = F.col("window_start") + to_interval(
            BURST_WINDOW - timedelta.resolution
        )
        bursts = scope.covered(bursts.withColumn("event_dt", window_end_inclusive))
    else:
        timelines = plan_card_timelines(batch.rows)
        candidates = timelines.without_lone_rows(batch.rows, BURST_WINDOW)
        bursts = timelines.apart(
            candidates, lambda facts, _: find_busy_periods(facts, settings=settings)
        )
    ChangeLogTable(warehouse, CARD_BURSTS).merge(bursts, batch.notes)


@step_with_scratch()
def _rescore_incrementally(
    warehouse: Warehouse,
    spec: TableSpec,
    find_hits: Callable[[DataFrame], DataFrame],
    lookback: timedelta,
    filter_hits: Callable[[DataFrame], DataFrame] = lambda hits: hits,
) -> None:
    """Run ``find_hits`` on the time ranges around new transactions, and merge the diff against the stored hits."""
    if not (batch := warehouse.backlog(FACT_TRANSACTIONS, spec)):
        return
    table = ChangeLogTable(warehouse, spec)
    if not warehouse.progress(FACT_TRANSACTIONS, spec):
        table.merge(filter_hits(find_hits(batch.rows)), batch.notes)
        return
    scope = Scope(batch.rows, lookback)
    context_facts = materialize(
        scope.context(warehouse.read(FACT_TRANSACTIONS)), "nearby-facts"
    )
    hits = filter_hits(scope.covered(find_hits(context_facts)))
    table.merge(diff_rows(table.read(scope.covered), hits, spec.key), batch.notes)


def _quarantine_unreportable(warehouse: Warehouse, hits: DataFrame) -> DataFrame:
    """Quarantine hits without a passport, skipping those already quarantined, and return the reportable hits."""
    hits = materialize(hits.select(*LIVE_REPORT.names), "hits")
    quarantine = LIVE_REPORT.quarantine
    new_rejects = hits.filter(~is_reportable()).join(
        warehouse.read(quarantine), list(LIVE_REPORT.key), "left_anti"
    )
    warehouse.write(
        Write(
            quarantine,
            new_rejects.withColumn("reason", F.lit("no_passport")),
            is_finding=True,
        )
    )
    return hits.filter(is_reportable())


def _as_events(facts: DataFrame) -> DataFrame:
    return facts.withColumnRenamed("transaction_date", "event_dt")
