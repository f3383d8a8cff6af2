"""Tests for inserts, deletes and key updates under the tables' integrity constraints."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from stipend.operators.integrity import (
    IntegrityError,
    key_faults,
    require_key_integrity,
)
from stipend.plans import changes, steps
from stipend.plans.counter_upkeep import add_counter
from stipend.plans.loads import compact
from stipend.schema import PAYMENTS, STAR_TABLES
from tests import small_country
from tests.support import get_input_files, make_df, offered, rows

EARLY = datetime(2024, 7, 1)
LATE = datetime(2024, 7, 2)


def test_inserts_earliest_valid_record_and_preserves_existing_persons(spark, country):
    new_persons = [
        (1, "RENAMED", "X", EARLY),
        (7, "A", None, LATE),
        (7, "A", None, None),
        (7, "B", None, EARLY),
        (7, "B", "X", EARLY),
        (7, "A" * 151, None, EARLY),
        (8, None, None, EARLY),
    ]
    merged = rows(
        changes.insert_if_absent(country, make_df(spark, "new_persons", new_persons))
    )
    assert merged == [(*person, False) for person in small_country.PERSONS] + [
        (7, "B", "X", True)
    ]
    changes.insert_if_absent(country, make_df(spark, "new_persons", new_persons[::-1]))
    assert rows(country.read("persons")) == [row[:3] for row in merged]


def test_append_stores_valid_rows_and_quarantines_invalid_rows(spark, country):
    persons = [
        (7, "SECOND", None, LATE),
        (7, "FIRST", None, EARLY),
        (8, "P8", "1" * 15, EARLY),
    ]
    payments = [
        *[offered(7, 10)] * 2,
        offered(8, 10),
        offered(8, 99),
        offered(8, 99, amount=None),
    ]
    outcomes_df = changes.append_rows(
        country,
        make_df(spark, "new_persons", persons),
        make_df(spark, "new_payments", payments),
    )
    stored = rows(country.read("payments"), *PAYMENTS.names)
    assert stored[:15] == small_country.TABLES["payments"]
    assert rows(outcomes_df.select("payment_id").dropna()) == [
        row[:1] for row in stored[15:]
    ]
    assert len({row[0] for row in stored}) == 17
    assert rows(country.read("persons"))[6:] == [(7, "FIRST", None)]
    assert rows(
        country.read(steps.REJECTED_PERSONS_TABLE), "person_name", "outcome"
    ) == [
        ("P8", "too_long"),
        ("SECOND", "duplicate_key"),
    ]
    assert rows(country.read(steps.REJECTED_PAYMENTS_TABLE), "outcome") == [
        ("missing_value",),
        ("unknown_municipality",),
        ("unknown_person",),
    ]


def test_referenced_municipality_blocks_entire_delete_request(spark, country):
    blocked_deletes_df = make_df(spark, "municipality_deletes", [(1, 10), (1, 12)])
    assert rows(
        changes.delete_restrict(country, "municipalities", blocked_deletes_df)
    ) == [
        (1, 10, 9, "blocked", True),
        (1, 12, 0, "refused", True),
    ]
    assert (
        country.unused_parts() == [] and "/plain/" in country.parts("municipalities")[0]
    )
    allowed_deletes_df = make_df(spark, "municipality_deletes", [(2, 12), (2, 77)])
    assert rows(
        changes.delete_restrict(country, "municipalities", allowed_deletes_df)
    ) == [
        (2, 12, 0, "deleted", False),
        (2, 77, 0, "absent", False),
    ]
    assert rows(country.read("municipalities"), "municipality_id") == [
        (10,),
        (11,),
        (20,),
        (30,),
    ]


def test_key_update_cascades_to_payments_and_records_collisions(spark, country):
    id_changes_df = make_df(
        spark, "municipality_id_changes", [(10, 99), (11, 20), (20, 11)]
    )
    changes.update_cascade(country, "municipalities", id_changes_df)
    assert rows(country.read("payments"), *PAYMENTS.names) == [
        (*row[:3], 99 if row[3] == 10 else row[3], *row[4:])
        for row in small_country.TABLES["payments"]
    ]
    assert rows(country.read("refused_municipality_id_changes")) == [
        (11, 20, "collision"),
        (20, 11, "collision"),
    ]
    require_key_integrity(*map(country.read, STAR_TABLES))


def test_cascade_that_orphans_payments_is_not_committed(spark, country, monkeypatch):
    monkeypatch.setattr(changes, "recode", lambda df, mapping, key: df)
    with pytest.raises(IntegrityError, match="break a key"):
        changes.update_cascade(
            country, "persons", make_df(spark, "person_id_changes", [(1, 50)])
        )
    assert country.version == 1


def test_id_chain_cascade_reports_outcome_for_each_existing_id(spark, country):
    chain = [(1, 50), (50, 51), (51, 52)]
    cycle = [(2, 60), (60, 2)]
    ambiguous = [(3, 70), (3, 71), (4, 80), (80, 81), (80, 82)]
    id_changes_df = make_df(spark, "person_id_changes", chain + cycle + ambiguous)
    rejected = [
        (2, None, "in_loop", 3),
        (3, None, "ambiguous", 1),
        (4, None, "ambiguous", 2),
    ]
    assert rows(changes.cascade_id_chains(country, id_changes_df)) == [
        (1, 52, "applied", 0, 7),
        *((*row, None) for row in rejected),
    ]
    assert rows(country.read("refused_person_id_changes")) == [
        row[:3] for row in rejected
    ]
    with pytest.raises(IntegrityError, match="refused key changes: 1"):
        changes.cascade_id_chains(
            country, make_df(spark, "person_id_changes", cycle), strict=True
        )


def test_person_id_update_rewrites_only_affected_files(spark, country, at_any_size):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    for table in ("persons", "payments"):
        compact(country, table)
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    snapshot = country.pinned()
    changes.update_cascade(
        country, "persons", make_df(spark, "person_id_changes", [(4, 50)])
    )
    for table, files_with_person in (("persons", 1), ("payments", 2)):
        assert (
            len(get_input_files(snapshot, table) - get_input_files(country, table))
            == files_with_person
        )
        assert country.since(snapshot).read(table).count() <= 2 * files_with_person
        assert country.read(table).count() == snapshot.read(table).count()


def test_merged_persons_keep_payments_and_are_counted_once(spark, country):
    add_counter(country, keep_current=True)
    links_df = make_df(spark, "person_id_changes", [(5, 99), (99, 4), (3, 1)])
    assert rows(changes.merge_linked_persons(country, links_df)) == [(3, 1), (5, 4)]
    assert rows(country.read("payments"), *PAYMENTS.names) == [
        (*row[:4], {3: 1, 5: 4}.get(row[4], row[4]), row[5])
        for row in small_country.TABLES["payments"]
    ]
    assert [row[3] for row in rows(country.read("municipalities"))] == [2, 2, 0, 1, 1]
    snapshot = country.pinned()
    assert rows(changes.merge_linked_persons(country, links_df)) == []
    assert all(country.parts(table) == snapshot.parts(table) for table in STAR_TABLES)


def test_strict_changes_are_atomic(spark, country):
    persons_df = make_df(spark, "new_persons", small_country.JULY_PERSONS)
    orphan_payment_df = make_df(spark, "new_payments", [offered(8, 10)])
    deletes_df = make_df(spark, "municipality_deletes", [(1, 10), (2, 12)])
    id_changes_df = make_df(spark, "municipality_id_changes", [(10, 11), (12, 13)])
    with pytest.raises(IntegrityError):
        changes.append_rows(country, persons_df, orphan_payment_df, strict=True)
    with pytest.raises(IntegrityError):
        changes.delete_restrict(country, "municipalities", deletes_df, strict=True)
    with pytest.raises(IntegrityError):
        changes.update_cascade(country, "municipalities", id_changes_df, strict=True)
    assert country.version == 1


KEYS = st.lists(
    st.none() | st.integers(-70, 70) | st.integers(-(2**63), 2**63 - 1), min_size=30
)


@given(KEYS, KEYS)
@example([63, -1, -64, 2**63 - 1, -(2**63), -1], [127, 63, 0, None])
def test_key_violation_counts_match_python_reference(spark, primary_keys, foreign_keys):
    def make_key_tables(keys):
        return {
            "person_id": make_df(spark, "persons", [(key, "", None) for key in keys])
        }

    counts = Counter(key for key in primary_keys if key is not None)
    nulls = [*primary_keys, *foreign_keys].count(None)
    duplicates = counts.total() - len(counts)
    orphans = len(set(foreign_keys) - set(primary_keys) - {None})
    assert rows(
        key_faults(make_key_tables(primary_keys), make_key_tables(foreign_keys))
    ) == [("person_id", nulls, duplicates, orphans)]
