"""Data quality metrics for deliveries: load counts, late arrivals, duplicates and missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillguard.analytics.measures import (
    aggregate_to_rows,
    operations,
    sum_successful_amounts,
)
from tillguard.functions.amounts import amount_value
from tillguard.functions.times import to_business_day
from tillguard.operators.facts import (
    TRANSACTION_DETAILS,
    DuplicateSplit,
    build_blacklist_entries,
)
from tillguard.operators.history import full_history, with_city
from tillguard.operators.keys import lookup_join, find_duplicate_rows
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.schemas import TableSpec

CHANGE_KINDS = ("new", "returned", "changed", "deleted")


def compute_control_totals(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute row, null and distinct counts for each column, to reconcile a copy with its source."""
    unpivoted_df = df.selectExpr(
        *(f"string({name}) AS {name}" for name in spec.names)
    ).unpivot([], None, "name", "value")
    column_metrics = (
        {
            "table_name": F.lit(spec.name),
            "column_name": F.lit(name),
            "row_count": F.expr(
                f"coalesce(sum(count) FILTER (WHERE name = '{name}'), 0)"
            ),
            "null_count": F.expr(
                f"coalesce(sum(count) FILTER (WHERE name = '{name}' AND value IS NULL), 0)"
            ),
            "distinct_count": F.expr(f"count(value) FILTER (WHERE name = '{name}')"),
        }
        for name in spec.names
    )
    return aggregate_to_rows(
        unpivoted_df.groupBy("name", "value").count(), column_metrics
    )


def count_terminal_changes(snapshots: DataFrame) -> DataFrame:
    """Count the new, returned, changed, unchanged and deleted terminals in each snapshot."""
    was_deleted = F.lag("deleted_flg").over(
        Window.partitionBy("terminal_id").orderBy("effective_from")
    )
    change_type = (
        F.when(F.col("deleted_flg"), "deleted")
        .when(was_deleted, "returned")
        .when(~was_deleted, "changed")
    )
    change_counts_df = (
        full_history(snapshots)
        .withColumn("kind", change_type.otherwise("new"))
        .groupBy(F.col("effective_from").alias("file_date"))
        .agg(
            *(
                F.expr(f"count_if(kind = '{name}') AS {name}_count")
                for name in CHANGE_KINDS
            )
        )
    )
    terminal_counts_df = snapshots.groupBy("file_date").agg(
        F.count_distinct("terminal_id").alias("listed")
    )
    unchanged_expr = (
        "listed - new_count - returned_count - changed_count AS unchanged_count"
    )
    daily_df = terminal_counts_df.join(change_counts_df, "file_date", "left").fillna(0)
    return daily_df.selectExpr(
        "file_date",
        "new_count",
        "returned_count",
        "changed_count",
        unchanged_expr,
        "deleted_count",
    )


def compute_load_counts(transactions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count inserted, skipped and rejected rows per delivery, assuming all rows in an ID's first delivery are loaded."""
    id_counts_df = (
        transactions.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id", "file_date")
        .count()
    )
    first_deliveries_df = id_counts_df.groupBy("transaction_id").agg(
        F.min("file_date").alias("file_date"),
        F.min_by("count", "file_date").alias("inserted"),
    )
    new_entries_df = build_blacklist_entries(blacklist).selectExpr(
        "effective_from AS file_date", "1 AS inserted"
    )
    return _reconcile_feed_counts(
        "transactions", transactions, "transaction_id", first_deliveries_df
    ).union(
        _reconcile_feed_counts(
            "passport_blacklist", blacklist, "passport", new_entries_df
        )
    )


def find_orphan_keys(
    link_name: str,
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return the ``foreign_key`` values, including null, that have no match in ``parent``, with their row counts."""
    key_counts_df = child.groupBy(F.col(foreign_key).alias("missing_value")).agg(
        F.count("*").alias("row_count")
    )
    orphans_df = key_counts_df.join(
        parent.select(F.col(parent_key).alias("missing_value")).distinct(),
        "missing_value",
        "left_anti",
    )
    return orphans_df.select(F.lit(link_name).alias("link_name"), "*")


def summarize_coverage_gaps(
    facts: DataFrame,
    terminal_history: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize the facts that some rule cannot evaluate: count and successful amount per delivery and first ``gap``."""
    accounts_df = accounts.selectExpr(
        "account_num", "client AS client_id", "1 AS known_account"
    )
    clients_df = clients.selectExpr("client_id", "passport_num", "1 AS known_client")
    owners_df = lookup_join(
        lookup_join(cards, accounts_df, "account_num", "left"),
        clients_df,
        "client_id",
        "left",
    )
    gap_reason = F.expr(
        """
        CASE WHEN transaction_date IS NULL THEN 'no_time' WHEN known_card IS NULL THEN 'no_card'
             WHEN known_account IS NULL THEN 'no_account' WHEN known_client IS NULL THEN 'no_client'
             WHEN passport_num IS NULL THEN 'no_passport' WHEN city IS NULL THEN 'no_city' END AS gap"""
    )
    return (
        lookup_join(
            with_city(facts, terminal_history),
            owners_df.withColumn("known_card", F.lit(1)),
            "card_num",
            "left",
        )
        .select(
            F.col("create_dt").alias("file_date"),
            gap_reason,
            "oper_result",
            amount_value().alias("amount_value"),
        )
        .filter("gap IS NOT NULL")
        .groupBy("file_date", "gap")
        .agg(operations(), sum_successful_amounts(settings))
    )


def find_redeliveries(transactions: DataFrame) -> DataFrame:
    """Find transaction IDs delivered more than once and list the columns in which the duplicates differ."""
    duplicates_df = find_duplicate_rows(transactions, ["transaction_id"])
    variants_df = duplicates_df.groupBy("transaction_id", *TRANSACTION_DETAILS).agg(
        F.count("*").alias("copies"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
    )
    differing_cols = (
        F.expr(
            f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in TRANSACTION_DETAILS
    )
    summary_df = variants_df.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.concat_ws(",", *differing_cols).alias("differing_columns"),
        F.min("first_date").alias("first_file_date"),
        F.max("last_date").alias("last_file_date"),
    )
    return summary_df.filter("copies > 1")


def profile_arrival_lag(transactions: DataFrame) -> DataFrame:
    """Count facts by event day and arrival lag in days, with each day's cumulative completeness."""
    facts_df = DuplicateSplit(transactions).facts()
    arrivals_df = (
        facts_df.withColumn("event_day", to_business_day())
        .filter("event_day IS NOT NULL")
        .groupBy("event_day", F.datediff("create_dt", "event_day").alias("days_late"))
        .agg(operations())
    )
    day_window = Window.partitionBy("event_day")
    running_total = F.sum("operations").over(day_window.orderBy("days_late"))
    return arrivals_df.withColumn(
        "complete_share", running_total / F.sum("operations").over(day_window)
    )


def find_missing_days(ledger: DataFrame) -> DataFrame:
    """Find the date ranges with no loaded file in each branch's feed, and count the failed attempts in each range.

    Every feed is expected on each day from the ledger's first to its last loaded file.
    """
    loaded_df = ledger.filter("processed_flg")
    first_day, last_day = (
        loaded_df.agg(agg_fn("file_date")).scalar() for agg_fn in (F.min, F.max)
    )
    # Aggregate to one row per series and day, so the window partitions below are bounded by the number of days.
    daily_df = (
        ledger.groupBy(
            F.regexp_replace("file_name", r"_[^_]*\z", "").alias("series"), "file_date"
        )
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(processed_flg) > 0 AS loaded"),
        )
        .withColumns({"first_day": first_day, "last_day": last_day})
    )
    # Gaps are anchored to the preceding loaded day. Add a loaded sentinel at first_day - 1 to detect leading gaps too.
    sentinels_df = daily_df.selectExpr(
        "series", "last_day", "first_day - 1 AS file_date", "true AS loaded"
    ).distinct()
    series_window = Window.partitionBy("series")
    last_loaded = F.max(F.expr("if(loaded, file_date, NULL)")).over(
        series_window.orderBy("file_date")
    )
    next_loaded = F.lead("last_loaded").over(series_window.orderBy("last_loaded"))
    return (
        daily_df.filter("file_date BETWEEN first_day AND last_day")
        .unionByName(sentinels_df, allowMissingColumns=True)
        .withColumn("last_loaded", last_loaded)
        .groupBy("series", "last_loaded", "last_day")
        .agg(F.expr("sum(if(loaded, 0, attempts)) AS failed_attempts"))
        .withColumns(
            {
                "gap_start": F.col("last_loaded") + 1,
                "gap_end": F.coalesce(next_loaded - 1, "last_day"),
            }
        )
        .withColumn("missing_days", F.datediff("gap_end", "last_loaded"))
        .filter("missing_days > 0")
        .select("series", "gap_start", "gap_end", "missing_days", "failed_attempts")
    )


def _reconcile_feed_counts(
    feed: str, staged: DataFrame, key: str, inserted: DataFrame
) -> DataFrame:
    staged_counts_df = staged.groupBy("file_date").agg(
        F.count("*").alias("staged_rows"),
        F.count_if(F.isnull(key)).alias("rejected_rows"),
    )
    inserted_counts_df = inserted.groupBy("file_date").agg(
        F.sum("inserted").alias("inserted_rows")
    )
    return (
        staged_counts_df.join(inserted_counts_df, "file_date", "left")
        .fillna({"inserted_rows": 0})
        .withColumns(
            {
                "feed": F.lit(feed),
                "skipped_rows": F.expr("staged_rows - inserted_rows - rejected_rows"),
            }
        )
        .select(
            "feed",
            "file_date",
            "staged_rows",
            "inserted_rows",
            "skipped_rows",
            "rejected_rows",
        )
    )
