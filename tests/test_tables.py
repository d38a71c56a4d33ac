from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.samples import Stop, count_rows, make_dataframe
from tillguard import schemas, scratch
from tillguard.errors import DataQualityError, SchemaMismatchError, TillguardError
from tillguard.schemas import TableSpec
from tillguard.session import run_concurrently
from tillguard.sources import keyed, tables
from tillguard.sources.extracts import CatalogSource, JdbcSource, key_range_predicates
from tillguard.sources.folders import Folder
from tillguard.sources.tables import Warehouse, Write

NOTES_SPEC = TableSpec(
    "notes", {"name": "string", "size": "int"}, key=("name",), defaults={"size": "7"}
)
OTHER_SPEC = replace(NOTES_SPEC, name="other")


def notes(spark, *names):
    return make_dataframe(spark, NOTES_SPEC, [(name, 1) for name in names])


def test_create_tables_creates_empty_typed_tables_and_is_idempotent(spark, warehouse):
    warehouse.create_tables()
    warehouse.append(
        schemas.DIM_CARDS, make_dataframe(spark, schemas.DIM_CARDS, [("K1", "A1")])
    )
    warehouse.create_tables()
    warehouse.register_views()
    for spec in schemas.MAIN_TABLES + schemas.FINDING_TABLES:
        assert spark.table(spec.name).dtypes == list(spec.columns.items())
        assert spark.table(spec.name).count() == (spec is schemas.DIM_CARDS)


def test_create_tables_raises_on_schema_mismatch(warehouse):
    warehouse.create_tables([NOTES_SPEC])
    with pytest.raises(SchemaMismatchError):
        warehouse.create_tables([TableSpec("notes", {"name": "string"})])


def test_append_matches_columns_by_name_and_fills_defaults(spark, warehouse):
    warehouse.append(
        NOTES_SPEC, spark.sql("SELECT 2L AS size, 'x' AS stray, 'a' AS name")
    )
    warehouse.append(NOTES_SPEC, spark.sql("SELECT 'b' AS name"))
    assert count_rows(warehouse.read(NOTES_SPEC)) == {("a", 2): 1, ("b", 7): 1}


def test_replace_can_overwrite_its_source_table(spark, warehouse):
    warehouse.append(NOTES_SPEC, notes(spark, "a", "b"))
    assert (
        warehouse.replace(NOTES_SPEC, warehouse.read(NOTES_SPEC).filter("name = 'b'"))
        == 1
    )
    assert count_rows(warehouse.read(NOTES_SPEC), "name") == {"b": 1}
    assert len(warehouse.table(NOTES_SPEC).unused_paths()) == 1


def test_write_overwrites_only_data_with_same_label(spark, warehouse):
    for name, label in (("a", "day 1/2"), ("b", "day.2"), ("c", "day 1/2")):
        warehouse.write(Write(NOTES_SPEC, notes(spark, name), label))
    assert count_rows(warehouse.read(NOTES_SPEC), "name") == {"b": 1, "c": 1}


def test_multi_table_write_commits_nothing_if_one_write_fails(spark, warehouse):
    warehouse.append(NOTES_SPEC, notes(spark, "old"))
    failing_df = notes(spark, "new").withColumn(
        "size", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.write(
            Write(OTHER_SPEC, notes(spark, "new")), Write(NOTES_SPEC, failing_df)
        )
    assert count_rows(warehouse.read(NOTES_SPEC), "name") == {"old": 1}
    assert warehouse.read(OTHER_SPEC).isEmpty()


def test_uncommitted_rows_are_not_visible(spark, warehouse, stop_before_commit):
    warehouse.append(NOTES_SPEC, notes(spark, "old"))
    stop_before_commit(NOTES_SPEC)
    with pytest.raises(Stop):
        warehouse.replace(NOTES_SPEC, notes(spark, "new"))
    assert count_rows(warehouse.read(NOTES_SPEC), "name") == {"old": 1}


def test_strict_mode_commits_only_data_quality_findings(spark, warehouse):
    with pytest.raises(DataQualityError, match="other"):
        replace(warehouse, strict=True).write(
            Write(OTHER_SPEC, notes(spark, "bad"), is_finding=True),
            Write(NOTES_SPEC, notes(spark, "a")),
        )
    assert (warehouse.read(OTHER_SPEC).count(), warehouse.read(NOTES_SPEC).count()) == (
        1,
        0,
    )


def test_backlog_returns_rows_not_yet_committed_to_target(spark, warehouse):
    warehouse.append(NOTES_SPEC, notes(spark, "a"))
    batch = warehouse.backlog(NOTES_SPEC, OTHER_SPEC)
    warehouse.write(Write(OTHER_SPEC, batch.rows, notes=batch.notes))
    assert warehouse.backlog(NOTES_SPEC, OTHER_SPEC) is None
    warehouse.append(NOTES_SPEC, notes(spark, "b"))
    assert count_rows(warehouse.backlog(NOTES_SPEC, OTHER_SPEC).rows, "name") == {
        "b": 1
    }


def test_filesystem_calls_per_batch_stay_bounded_as_commit_log_grows(
    spark, warehouse, monkeypatch
):
    def count_filesystem_calls(num_commits: int) -> int:
        table = warehouse.table(NOTES_SPEC)
        while table.version < num_commits:
            table.note({})
        spy = MagicMock()
        with monkeypatch.context() as patch:
            for name in ("has", "names", "read_text"):
                patch.setattr(
                    Folder,
                    name,
                    lambda *args, original=getattr(Folder, name): spy()
                    and original(*args),
                )
            warehouse.append(NOTES_SPEC, notes(spark, "a"))
            warehouse.backlog(NOTES_SPEC, OTHER_SPEC)
        return spy.call_count

    assert (
        count_filesystem_calls(10)
        <= count_filesystem_calls(100)
        == count_filesystem_calls(1000)
        < 15
    )
    assert Warehouse(spark, warehouse.location).table(NOTES_SPEC).version == 1001


def test_compaction_merges_old_parts_and_preserves_versioned_reads(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    table = warehouse.table(NOTES_SPEC)
    names = "abcdefghijk"
    for name in names:
        warehouse.write(
            Write(
                NOTES_SPEC,
                notes(spark, name).coalesce(1),
                replaces="name = 'b'" if name == "e" else None,
            )
        )
    assert len(table.read().inputFiles()) <= 4
    for version in (0, 3, 6, 10):
        assert sorted(count_rows(table.read(after=version), "name").elements()) == list(
            names[version:].replace("b", "")
        )
    assert set(count_rows(table.read(after=1, until=4), "name")) == set("bcd")


def test_write_overwrites_rows_matching_predicate(spark, warehouse):
    warehouse.append(NOTES_SPEC, notes(spark, "a", "b", None))
    warehouse.write(
        Write(
            NOTES_SPEC,
            notes(spark, "a", "c").withColumn("size", F.lit(2)),
            replaces="name = 'a'",
        )
    )
    assert set(count_rows(warehouse.read(NOTES_SPEC))) == {
        ("b", 1),
        (None, 1),
        ("a", 2),
        ("c", 2),
    }
    assert [
        set(count_rows(df)) for df in warehouse.table(NOTES_SPEC).exchanged_since(1)
    ] == [{("a", 1)}, {("a", 2), ("c", 2)}]


def test_last_id_is_tracked_without_scan_and_never_decreases(spark, warehouse):
    for max_id in (41, 7):
        warehouse.replace(
            schemas.LOAD_LEDGER,
            make_dataframe(spark, schemas.LOAD_LEDGER, [(max_id,), (-1,)]),
        )
    assert warehouse.table(schemas.LOAD_LEDGER).last_id == 41


def test_change_log_table_returns_latest_state_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 3)
    table, expected = keyed.ChangeLogTable(warehouse, NOTES_SPEC), {}
    for step, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2, "b": None}, {"c": 3}, {"b": 4, "c": None}]
    ):
        table.merge(
            make_dataframe(spark, NOTES_SPEC, changes.items()).withColumn(
                "withdrawn", F.isnull("size")
            ),
            {"step": step},
        )
        expected = {name: size for name, size in (expected | changes).items() if size}
        assert count_rows(table.read()) == dict.fromkeys(expected.items(), 1)
        assert table.log.notes == {"step": step}
    assert len(table.log.unused_paths()) == 3


def test_scratch_tables_use_shared_root_and_require_checkpoint_dir_on_cluster(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert (
        scratch.get_scratch_root(spark).removeprefix("file:")
        in materialized_df.inputFiles()[0]
    )
    cluster_session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    for cluster_session.sparkContext.master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(TillguardError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(cluster_session)


def test_step_cleans_up_only_its_own_scratch_tables(spark):
    def create_scratch_file() -> Path:
        return Path(
            urlparse(
                scratch.materialize(spark.range(3), "numbers").inputFiles()[0]
            ).path
        )

    existing_file = create_scratch_file()
    with scratch.step_with_scratch():
        step_files = run_concurrently(spark, create_scratch_file, create_scratch_file)
        assert all(path.exists() for path in step_files)
    assert existing_file.exists() and not any(path.exists() for path in step_files)


@pytest.mark.parametrize("split_points", [[], ["m"], ["b", "m", "o'x"]])
def test_key_range_predicates_match_each_row_exactly_once(spark, split_points):
    df = notes(spark, None, "", "a", "b", "m", "o'x", "z")
    match_count = sum(
        F.coalesce(F.expr(predicate).cast("int"), F.lit(0))
        for predicate in key_range_predicates("name", split_points)
    )
    assert count_rows(df.select(match_count)) == {(1,): 7}


def test_jdbc_source_partitions_reads_by_key_range():
    # The JDBC URL and user are placeholders; no connection is opened.
    session = MagicMock()
    JdbcSource(session, "jdbc:example:bank", {"user": "nobody"}, {"cards": ["5"]}).read(
        schemas.STG_CARDS
    )
    session.read.jdbc.assert_called_once_with(
        "jdbc:example:bank",
        "cards",
        predicates=["card_num < '5' OR card_num IS NULL", "card_num >= '5'"],
        properties={"fetchsize": "10000", "user": "nobody"},
    )


@pytest.mark.parametrize(
    "keys, sizes",
    [
        ([*"aBcDeFgH", None], [3, 2, 2, 2]),
        ([*"aaaaaabc"], [6, 2]),
        ([None], [1]),
        ([], [0]),
    ],
    ids=["other collation", "hot key", "null key", "empty"],
)
def test_jdbc_source_computes_balanced_key_ranges_in_database(keys, sizes):
    # The JDBC URL is a placeholder; the queries run against in-process DuckDB instead.
    connection = duckdb.connect()
    session = MagicMock()
    connection.execute("CREATE TABLE cards (card_num VARCHAR COLLATE NOCASE)")
    connection.execute("INSERT INTO cards SELECT unnest(?::VARCHAR[])", [keys])
    session.read.jdbc.side_effect = lambda _, table, **__: MagicMock(
        collect=connection.sql(f"FROM {table}").fetchall
    )
    JdbcSource(session, "jdbc:example:bank", connections=4).read(schemas.STG_CARDS)
    predicates = session.read.jdbc.call_args.kwargs["predicates"]
    assert [
        len(connection.sql(f"FROM cards WHERE {predicate}").fetchall())
        for predicate in predicates
    ] == sizes


def test_catalog_source_reads_source_tables(spark):
    make_dataframe(
        spark, schemas.STG_CARDS, [("K1", "A1")]
    ).createOrReplaceGlobalTempView("cards")
    assert count_rows(CatalogSource(spark, "global_temp").read(schemas.STG_CARDS)) == {
        ("K1", "A1", None, None): 1
    }
