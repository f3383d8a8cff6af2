"""Tests that maintenance key checks avoid unnecessary reads without missing violations."""

import re

import pytest

from stipend.operators import integrity
from stipend.operators.integrity import IntegrityError, key_faults
from stipend.plans import changes, maintenance
from tests.support import make_df


@pytest.fixture
def run_with_last_steps(spark, country, monkeypatch):
    """Return a cycle runner whose first four steps are no-ops and whose deletes call `delete_fn`."""
    empty_outcomes = spark.createDataFrame([], "id LONG, outcome STRING")

    def run(delete_fn):
        def fake_delete_restrict(warehouse, table, requests):
            delete_fn(table)
            return empty_outcomes

        for step in ("_merge", "_insert", "_renumber"):
            monkeypatch.setattr(maintenance, step, lambda *args: empty_outcomes)
        monkeypatch.setattr(changes, "delete_restrict", fake_delete_restrict)
        inputs = {name: make_df(spark, name, []) for name in maintenance.INPUT_TABLES}
        maintenance.maintenance_cycle(country, inputs)

    return run


def test_keys_are_revalidated_only_for_changed_tables(
    country, run_with_last_steps, monkeypatch
):
    checked_keys = []

    def spy_key_faults(primary, foreign):
        checked_keys.append(sorted(primary))
        return key_faults(primary, foreign)

    monkeypatch.setattr(integrity, "key_faults", spy_key_faults)
    run_with_last_steps(lambda table: country.replace(table, country.read(table)))
    all_keys = ["municipality_id", "payment_id", "person_id"]
    assert checked_keys == [all_keys, ["person_id"], ["municipality_id"]]


def test_cycle_fails_when_step_orphans_unmodified_payments(
    country, run_with_last_steps
):
    def delete_person(table):
        country.replace(table, country.read(table).filter("person_id != 4"))

    with pytest.raises(IntegrityError, match="person_id has 1 orphans"):
        run_with_last_steps(delete_person)


def test_shuffle_partitioning_excludes_key_name(spark, capsys):
    ids = spark.range(9).selectExpr("id AS person_id", "id AS payment_id")
    key_faults({"person_id": ids, "payment_id": ids}, {"person_id": ids}).explain()
    shuffles = re.findall(
        r"hashpartitioning\(([^)]*word[^)]*), \d+\)", capsys.readouterr().out
    )
    assert shuffles and all(re.fullmatch(r"word#\w+", keys) for keys in shuffles)
