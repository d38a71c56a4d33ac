"""Queries that load the warehouse dimension and fact tables from the staged extracts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.operators import history
from tillguard.operators.dimensions import ACCOUNTS, CARDS, CLIENTS, Dimension
from tillguard.operators.keys import union_all
from tillguard.plans import loading
from tillguard.plans.presets import CODED, DOCUMENTED
from tillguard.queries.inputs import LAST_DELIVERY, Extracts, create_temp_warehouse
from tillguard.schemas import TableSpec
from tillguard.sources.tables import Batch


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables with the coded preset and return staged and stored row counts per table."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.create_tables(schemas.WAREHOUSE_TABLES)
    loading.load_warehouse(warehouse, CODED, extracts)
    return union_all(
        extracts.read(staging_table).agg(
            F.lit(target_table.name).alias("table_name"),
            F.count("*").alias("staged_rows"),
            warehouse.read(target_table)
            .agg(F.count("*"))
            .scalar()
            .alias("stored_rows"),
        )
        for target_table, staging_table in loading.STAGING_TABLE_BY_TARGET.items()
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables with the documented preset and count quarantined rows by input table and reason."""
    warehouse = create_temp_warehouse(spark)
    loading.load_warehouse(warehouse, DOCUMENTED, Extracts(spark, data_dir))
    return loading.quarantine_counts(warehouse)


def dim_clients_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the client dimension from its source table and return it."""
    return _refresh_and_read_dimension(spark, data_dir, CLIENTS)


def dim_accounts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the account dimension from its source table and return it."""
    return _refresh_and_read_dimension(spark, data_dir, ACCOUNTS)


def dim_cards_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the card dimension from its source table and return it."""
    return _refresh_and_read_dimension(spark, data_dir, CARDS)


def terminal_history_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return an insert-only history in which each terminal keeps its first-seen attributes."""
    return _load_in_two_batches(
        spark, data_dir, schemas.DIM_TERMINALS, loading.add_new_terminals
    )


def terminal_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of all updates, deletions and reactivations in the snapshots."""
    return _load_and_read_table(
        spark, data_dir, schemas.DIM_TERMINALS, loading.rebuild_terminal_history
    )


def terminal_history_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the history of all earlier ones and return the versions opened or closed."""
    snapshots = Extracts(spark, data_dir).snapshots
    warehouse = create_temp_warehouse(spark)
    latest_date = max(loading.delivery_days(snapshots), default=None)
    loading.rebuild_terminal_history(
        warehouse,
        Batch(snapshots.filter(F.col("file_date") < F.lit(latest_date)), "earlier"),
    )
    loading.merge_terminal_snapshots(
        warehouse,
        Batch(snapshots.filter(F.col("file_date") == F.lit(latest_date)), "newest"),
    )
    return history.versions_changed_on(
        warehouse.read(schemas.DIM_TERMINALS), latest_date
    )


def terminals_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 17)
) -> DataFrame:
    """Return the terminals active on ``day``, with each version's effective dates and whether it is still current."""
    return history.terminals_on(Extracts(spark, data_dir).terminal_history, day)


def latest_terminal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active terminal from the latest snapshot, which supersedes all earlier ones."""
    return history.snapshot_rows(
        history.latest_snapshot(Extracts(spark, data_dir).snapshots)
    )


def fact_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table, keeping all rows from each transaction ID's first delivery."""
    loader = partial(loading.load_transactions, unique=False)
    return _load_in_two_batches(
        spark, data_dir, schemas.FACT_TRANSACTIONS, loader
    ).drop("transaction_day")


def fact_transactions_unique_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table, deduplicated to one row per transaction ID."""
    facts = _load_in_two_batches(
        spark, data_dir, schemas.FACT_TRANSACTIONS, loading.load_transactions
    )
    return facts.drop("transaction_day")


def fact_blacklist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the blacklist with one row per passport and entry date, effective from its first delivery."""
    return _load_in_two_batches(
        spark, data_dir, schemas.FACT_BLACKLIST, loading.load_blacklist
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged and source rows that violate each key, length or format constraint, by key value."""
    warehouse = create_temp_warehouse(spark)
    loading.check_constraints(warehouse, Extracts(spark, data_dir))
    grouped_violations = warehouse.read(schemas.VIOLATIONS).groupBy(
        "table_name", "column_name", "violation", "key_value"
    )
    return grouped_violations.agg(F.count("*").alias("row_count"))


def _refresh_and_read_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return _load_and_read_table(
        spark,
        data_dir,
        dimension.stored,
        partial(loading.refresh_dimension, dimension=dimension),
    )


def _load_and_read_table(
    spark: SparkSession, data_dir: str, table: TableSpec, loader: loading.Loader
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    loader(
        warehouse,
        Batch(
            Extracts(spark, data_dir).read(loading.STAGING_TABLE_BY_TARGET[table]),
            "import",
        ),
    )
    return warehouse.read(table)


def _load_in_two_batches(
    spark: SparkSession, data_dir: str, table: TableSpec, loader: loading.Loader
) -> DataFrame:
    """Load the backlog into an empty table, then load the last delivery incrementally."""
    warehouse = create_temp_warehouse(spark)
    staged = Extracts(spark, data_dir).read(loading.STAGING_TABLE_BY_TARGET[table])
    is_backlog = F.col("file_date") < F.lit(LAST_DELIVERY)
    loader(warehouse, Batch(staged.filter(is_backlog), "backlog"))
    loader(warehouse, Batch(staged.filter(~is_backlog), "last-delivery"))
    return warehouse.read(table)
