"""Tests for atomic warehouse commits and the scratch storage used by jobs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stipend.plans.loads import compact
from stipend.session import run_concurrently
from stipend.sources.scratch import scratch_table, shared_folder
from stipend.sources.warehouse import Warehouse
from tests.support import get_input_files, make_df, rows


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def add_person(warehouse, person_id):
    with warehouse.change() as txn:
        txn.append(
            "persons", make_df(warehouse.spark, "persons", [(person_id, "NEW", None)])
        )


def test_changes_are_invisible_until_committed(spark, country):
    with country.change() as txn:
        txn.append("persons", make_df(spark, "persons", [(7, "P7", None)]))
        txn.drop("payments")
        assert txn.read("persons").count() == 7
        assert reopen_warehouse(country).read("persons").count() == 6
    assert reopen_warehouse(country).read("persons").count() == 7
    with pytest.raises(LookupError, match="payments"):
        reopen_warehouse(country).read("payments")


def test_failed_transaction_leaves_only_an_orphaned_part(spark, country):
    with pytest.raises(InterruptedError), country.change() as txn:
        txn.replace("persons", make_df(spark, "persons", []))
        raise InterruptedError
    assert (
        country.read("persons").count()
        == reopen_warehouse(country).read("persons").count()
        == 6
    )
    assert len(country.unused_parts()) == 1


def test_conflicting_commit_is_rejected(country):
    stale_writer = reopen_warehouse(country)
    add_person(country, 7)
    with pytest.raises(FileExistsError):
        add_person(stale_writer, 8)
    assert rows(reopen_warehouse(country).read("persons"), "person_id")[-1] == (7,)


def test_attach_rejects_existing_table(country, empty):
    with pytest.raises(ValueError, match="already has payments"):
        country.attach(empty, "payments")


def test_snapshots_are_isolated_and_support_incremental_reads(country):
    snapshot = country.pinned()
    original_df = country.read("persons")
    add_person(country, 7)
    assert original_df.count() == snapshot.read("persons").count() == 6
    assert rows(country.since(snapshot).read("persons")) == [(7, "NEW", None)]
    assert rows(country.since(snapshot).read("payments")) == []


def test_revise_rewrites_only_affected_parts(country):
    add_person(country, 7)
    add_person(country, 8)
    attached_part, _, person_8_part = country.parts("persons")
    is_person_7 = F.col("person_id") == 7
    with country.change() as txn:
        txn.revise(
            "persons",
            lambda df: df.filter(is_person_7),
            lambda df: df.filter(~is_person_7),
        )
    assert country.parts("persons")[:2] == [attached_part, person_8_part]
    assert rows(country.read("persons"), "person_id")[-2:] == [(6,), (8,)]


def test_revise_keeps_unaffected_attached_files_with_special_characters_in_path(
    spark, tmp_path
):
    folder = tmp_path / "a b+c%é"
    persons = make_df(
        spark,
        "persons",
        [(person_id, "P", f"T {person_id % 3}") for person_id in range(12)],
    )
    persons.repartition(2).write.partitionBy("tax_id").parquet(
        f"{folder}/persons.parquet"
    )
    warehouse = Warehouse(spark, f"{folder}/warehouse").attach(str(folder), "persons")
    for person_id in range(0, 9, 3):
        files_before, is_target = (
            get_input_files(warehouse, "persons"),
            F.col("person_id") == person_id,
        )
        with warehouse.change() as txn:
            txn.revise(
                "persons",
                lambda df: df.filter(is_target),
                lambda df: df.filter(~is_target),
            )
        assert len(files_before - get_input_files(warehouse, "persons")) == 1
    assert rows(reopen_warehouse(warehouse).read("persons")) == rows(
        persons.filter("person_id NOT IN (0, 3, 6)")
    )


def test_empty_append_adds_no_part(spark, country):
    parts_before = country.parts("persons")
    with country.change() as txn:
        assert rows(txn.append("persons", make_df(spark, "persons", []))) == []
    assert country.parts("persons") == parts_before


def test_compacting_small_parts_limits_part_count(spark, country):
    add_person(country, 7)
    snapshot = country.pinned()
    for person_id in range(10, 28):
        with country.change() as txn:
            txn.append("persons", make_df(spark, "persons", [(person_id, "NEW", None)]))
            txn.fold_small_parts()
    assert len(country.parts("persons")) == 2 + 2 + 2
    assert rows(country.since(snapshot).read("persons"), "person_id") == [
        (n,) for n in range(10, 28)
    ]


@pytest.mark.parametrize("table", ["municipalities", "persons", "payments"])
def test_compaction_preserves_rows(country, table):
    add_person(country, 7)
    rows_before = rows(country.read(table))
    compact(country, table)
    assert len(country.parts(table)) == 1
    assert rows(country.read(table)) == rows_before


def test_scratch_table_uses_shared_folder_and_is_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), scratch_table(spark.range(3)) as scratch_df:
        file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(shared_folder(spark)).path) and file.exists()
        )
        raise InterruptedError
    assert not file.parent.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
