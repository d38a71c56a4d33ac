"""Audit the changes a job made to the warehouse. Only the parts of a table that the job modified are compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.operators.key_sets import KeySet
from tillguard.schemas import DIM_TERMINALS, FRAUD_REPORT, TableSpec
from tillguard.sources.tables import WarehouseSnapshot

_ROW_DATE_COLUMNS = ("create_dt", "effective_from", "report_dt")


def compute_net_changes(before: WarehouseSnapshot, spec: TableSpec) -> DataFrame:
    """Return each distinct row whose count changed since the snapshot, ignoring ``id``. ``gained`` is the signed delta."""
    removed_df, added_df = before.warehouse.table(spec).exchanged_since(
        before.versions[spec.name]
    )
    deltas_df = removed_df.withColumn("gained", F.lit(-1)).unionByName(
        added_df.withColumn("gained", F.lit(1))
    )
    columns = [name for name in spec.names if name != "id"]
    return (
        deltas_df.groupBy(*columns)
        .agg(F.sum("gained").alias("gained"))
        .filter("gained != 0")
    )


def changes_by_key(before: WarehouseSnapshot, spec: TableSpec) -> DataFrame:
    """Count the added, removed and current rows for each changed key. The fraud report is keyed by passport."""
    key_col = F.col("passport" if spec is FRAUD_REPORT else spec.names[0]).alias(
        "key_value"
    )
    agg_exprs = (
        "sum(greatest(gained, 0)) AS rows_added",
        "sum(greatest(-gained, 0)) AS rows_removed",
    )
    changed_keys = KeySet(
        compute_net_changes(before, spec).groupBy(key_col).agg(*map(F.expr, agg_exprs)),
        ["key_value"],
    )
    current_counts_df = (
        changed_keys.matches(before.warehouse.read(spec).select(key_col))
        .groupBy("key_value")
        .count()
    )
    return changed_keys.keys.join(current_counts_df, "key_value", "left").selectExpr(
        f"'{spec.name}' AS table_name",
        "key_value",
        "rows_added",
        "rows_removed",
        "coalesce(count, 0) AS rows_after",
    )


def get_changed_rows(before: WarehouseSnapshot, spec: TableSpec) -> DataFrame:
    """Return the key and date of every added or removed row. The fraud report is keyed by transaction."""
    is_report = spec is FRAUD_REPORT
    return compute_net_changes(before, spec).selectExpr(
        f"'{spec.name}' AS table_name",
        f"explode(array_repeat({'transaction_id' if is_report else spec.names[0]}, int(abs(gained)))) AS key_value",
        f"string({'rule_code' if is_report else 'NULL'}) AS rule_code",
        f"{next(name for name in _ROW_DATE_COLUMNS if name in spec.columns)} AS row_date",
        "if(gained > 0, 'added', 'removed') AS change_type",
    )


def classify_version_repairs(before: WarehouseSnapshot) -> DataFrame:
    """Compare the terminal history with the snapshot and label each version in either with its ``repair_action``."""
    previous_df, current_df = (
        source.read(DIM_TERMINALS).select(
            *DIM_TERMINALS.key, F.struct(*DIM_TERMINALS.names).alias(name)
        )
        for source, name in ((before, "was"), (before.warehouse, "now"))
    )
    action = """CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
                     WHEN was = now THEN 'kept' ELSE 'changed' END AS repair_action"""
    joined_df = previous_df.join(
        current_df, list(DIM_TERMINALS.key), "full"
    ).withColumn("version", F.coalesce("now", "was"))
    return joined_df.selectExpr("version.*", action)
