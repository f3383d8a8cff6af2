"""Report tests on small, hand-checked tables: ties, boundaries, ordering and parameters."""

from datetime import date
from decimal import Decimal

import pytest

from stipend.reports import (
    amounts,
    audits,
    concentration,
    flows,
    headcounts,
    histories,
    profiles,
)
from tests import small_country
from tests.support import (
    assert_rows,
    make_df,
    collect_in_order,
    month,
    with_payment_ids,
    make_payment,
    rows,
)

SAME_NAME_MUNICIPALITIES = [(1, "ALFA", "MG"), (2, "ALFA", "MG"), (3, "BETA", "MG")]


@pytest.fixture(scope="module")
def persons(spark):
    return make_df(spark, "persons", small_country.PERSONS)


@pytest.fixture(scope="module")
def tables(spark):
    """Return a factory for (payments, municipalities) DataFrames, defaulting to `small_country`."""

    def build(
        payments=small_country.PAYMENTS, municipalities=small_country.MUNICIPALITIES
    ):
        return make_df(spark, "payments", with_payment_ids(payments)), make_df(
            spark, "municipalities", municipalities
        )

    return build


def test_history_is_sorted_by_date_and_flags_only_prior_year_arrears(tables, persons):
    payments, municipalities = tables()

    def collect_history(**filters):
        return collect_in_order(
            histories.payment_history(payments, persons, municipalities, **filters)
        )

    history = collect_history(person_id=1, municipality_id=10)
    assert history[0] == ("P1", 600, False, "12-2023", True, "12-2023")
    assert history[1:] == [
        ("P1", 600, True, f"0{m}-2024", False, None) for m in range(1, 7)
    ]
    assert collect_history(municipality_id=10) == history
    assert [row[4] for row in collect_history(person_id=2, municipality_id=10)] == [
        False,
        False,
    ]
    assert collect_history(municipality_id=11) == []


def test_tied_states_share_one_cumulative_value(tables):
    expected = [
        ("MG", Decimal("8500.01"), 63.909802, 63.909802, 2833.336667, 4250.005),
        ("BA", 2400, 18.045099, 100, 1200, 2400),
        ("DF", 2400, 18.045099, 100, 2400, 2400),
    ]
    assert_rows(
        collect_in_order(concentration.state_concentration(*tables())), expected, 1e-6
    )


@pytest.mark.parametrize(
    ("in_ba", "expected"),
    [
        ("-100", [("BA", None, None), ("MG", None, None)]),
        ("-300", [("BA", 150, 150), ("MG", -50, 100)]),
    ],
)
def test_state_shares_with_non_positive_grand_total(tables, in_ba, expected):
    payments = [make_payment(1, 10, 1, "100"), make_payment(2, 20, 1, in_ba)]
    report = concentration.state_concentration(*tables(payments))
    assert (
        collect_in_order(report, "state", "pct_of_total", "cumulative_pct") == expected
    )


def test_trend_computes_change_from_unrounded_average(tables):
    assert collect_in_order(headcounts.city_vs_state_trend(*tables(), city="ALFA"))[
        :4
    ] == [
        ("2024-01", 2, 2, 0, 0),
        ("2024-02", 2, 2, 0, Decimal("33.33")),
        ("2024-03", 1, 1, -50, -50),
        ("2024-04", 1, 1, 0, 0),
    ]


def test_trend_skips_months_without_city_payments(tables):
    payments = [
        make_payment(1, 10, date(2024, 1, 15)),
        make_payment(1, 11, 2),
        make_payment(1, 10, 3),
        make_payment(2, 10, 3),
    ]
    report = headcounts.city_vs_state_trend(*tables(payments), city="ALFA")
    assert collect_in_order(report) == [
        ("2024-01", 1, 1, 0, 0),
        ("2024-03", 2, 2, 100, 100),
    ]


@pytest.mark.parametrize(
    ("city", "extra", "expected"),
    [
        ("ALFA", [], (2, 1, 50)),
        ("ALFA", [make_payment(1, 10, date(2024, 6, 15))], (2, 1, 50)),
        ("ALFA", [make_payment(1, 10, 7)], (2, 0, 0)),
        ("GAMA", [], (0, 0, None)),
    ],
)
def test_continuous_dependency_requires_exactly_six_months(
    tables, city, extra, expected
):
    report = histories.continuous_dependency(
        *tables(small_country.PAYMENTS + extra), city=city
    )
    assert rows(report) == [expected]


def test_exactly_twice_the_mean_is_not_an_outlier(tables, persons):
    payments, municipalities = tables()
    assert rows(audits.payment_outliers(payments, persons, municipalities)) == [
        ("P2", "ALFA", "MG", 3000, 912.5)
    ]
    lower_factor_outliers = audits.payment_outliers(
        payments, persons, municipalities, factor=1.999
    )
    assert collect_in_order(lower_factor_outliers, "amount") == [(3000,), (1600,)]


@pytest.mark.parametrize(
    ("cents", "expected"),
    [([0, 0, 1], [1]), ([-1, 0, 0], [0, 0]), ([-1, -1, 0], [0, -1, -1])],
)
def test_fractional_cent_threshold_is_compared_exactly(
    tables, persons, cents, expected
):
    payments, municipalities = tables(
        [make_payment(1, 10, 1, f"{cent}e-2") for cent in cents]
    )
    outliers = collect_in_order(
        audits.payment_outliers(payments, persons, municipalities), "amount"
    )
    assert [amount * 100 for (amount,) in outliers] == expected


def test_high_spend_threshold_is_strict_and_covers_all_years(tables):
    report = concentration.high_spend_municipalities(*tables(), threshold=2400)
    assert rows(report) == [("ALFA", "MG", 7900, 2)]


def test_person_is_counted_in_both_capital_and_interior(tables):
    report = concentration.capital_vs_interior(*tables(), capital="BETA")
    assert rows(report) == [("capital", Decimal("1200.01"), 2), ("interior", 7300, 2)]


def test_beneficiary_change_compares_exact_dates(tables):
    payments = [*small_country.PAYMENTS, make_payment(6, 30, date(2024, 1, 15))]
    report = headcounts.beneficiary_change(*tables(payments))
    assert collect_in_order(report) == [("BA", 1, 2, 1), ("MG", 3, 2, -1)]


def test_same_name_municipalities_are_grouped_in_median_but_not_in_high_spend(tables):
    inputs = tables(
        [
            make_payment(1, 1),
            make_payment(1, 2),
            *(make_payment(person_id, 3) for person_id in range(4)),
        ],
        SAME_NAME_MUNICIPALITIES,
    )
    assert rows(headcounts.median_beneficiaries(*inputs, exclude_states=[])) == [
        ("MG", 2.5)
    ]
    assert concentration.high_spend_municipalities(*inputs, threshold=0).count() == 3


def test_top_lists_interleave_by_rank(tables):
    assert collect_in_order(
        amounts.top_municipalities(*tables(), focus_states=["BA"], n=2)
    ) == [
        ("focus", 1, "ALFA", "BA", 800),
        ("national", 1, "DELTA", "DF", 2400),
        ("national", 2, "ALFA", "MG", 912.5),
    ]


def test_tied_means_share_a_rank_without_exceeding_top_n(tables):
    payments = [
        make_payment(1, 12, amount="0.1"),
        make_payment(1, 11, amount="0.1"),
        *[make_payment(1, 10, 1, "0.1")] * 3,
    ]
    report = amounts.top_municipalities(*tables(payments), focus_states=[], n=2)
    assert collect_in_order(report) == [
        ("national", 1, name, "MG", 0.1) for name in ("ALFA", "BETA")
    ]


def test_amount_equal_to_cutoff_is_in_low_band(tables):
    report = amounts.value_band_split(*tables(), focus_states=["BA"])
    assert_rows(
        rows(report), [("focus", 3, 2, 1, 100 / 3), ("other", 11, 8, 3, 300 / 11)]
    )


def test_single_payment_state_has_null_stddev_and_sorts_first(tables):
    expected = [
        ("DF", 2400, 2400, 2400, None),
        ("MG", 500, 3000, 850.001, 757.554325),
        ("BA", 400, 1600, 800, 692.820323),
    ]
    assert_rows(
        collect_in_order(amounts.state_amount_profile(*tables())), expected, 1e-6
    )


def test_profile_is_the_same_from_python_and_from_sql(spark, tables):
    expected = [("ALFA", "MG", 7300, 2, 912.5, month(1), month(6))]
    assert rows(profiles.municipality_profile(*tables(), 10, 2024)) == expected
    assert rows(profiles.municipality_profile(*tables(), 12, 2024)) == []
    profiles.register_profile_function(*tables(), name="profile")
    assert rows(spark.sql("SELECT * FROM profile(10, 2024)")) == expected
    assert rows(spark.sql("SELECT total_amount FROM profile(10, 2023)")) == [(600,)]
    assert rows(spark.sql("SELECT * FROM profile(12, 2024)")) == []


def test_receipt_spell_spans_year_boundary(tables):
    payments, _ = tables([make_payment(1, 10, m) for m in (month(12, 2023), 1, 1, 4)])
    assert rows(histories.receipt_spells(payments)) == [
        (1, month(12, 2023), month(1), 2, 1800, None),
        (1, month(4), month(4), 1, 600, 2),
    ]


def test_gini_matches_pairwise_definition(tables):
    totals = [1, 1, 99, 100, 100, 250, 250, 250, 700, 5000, 5000]
    payments = [
        make_payment(person_id, 10, 1, str(amount))
        for person_id, amount in enumerate([*totals, 0, -5])
    ]
    gini = sum(abs(a - b) for a in totals for b in totals) / (
        2 * len(totals) * sum(totals)
    )
    expected_metrics = (11, 250, 100 * 10_000 / sum(totals), gini)
    report = concentration.person_concentration(*tables(payments))
    assert_rows(rows(report), [("MG", *expected_metrics), (None, *expected_metrics)])


def test_flows_distinguish_moves_from_entries_and_exits(tables):
    previous = [make_payment(person_id, 10, month(12, 2023)) for person_id in (1, 2, 3)]
    current = [
        make_payment(1, 11, 1, "650"),
        make_payment(2, 20),
        make_payment(4, 10, 1, "300"),
    ]
    inputs = tables(previous + current)
    period = flows.Period(date(2023, 12, 20), month(1))
    assert rows(flows.beneficiary_flows(*inputs, period)) == [
        ("BA", month(1), 0, 0, 1, 0, 0, 1),
        ("MG", month(1), 1, 1, 0, 1, 1, -1),
    ]
    assert rows(flows.spend_change_breakdown(*inputs)) == [
        ("BA", month(1), 600, 0, 0, 0, 600),
        ("MG", month(1), 300, -1200, 50, 0, -850),
    ]


def test_period_requires_at_least_two_months():
    with pytest.raises(ValueError, match="later month"):
        flows.Period(month(1), month(1))


def test_flows_and_cohorts_cover_multi_year_history(tables):
    months = [
        month(number, year) for year in range(2013, 2025) for number in range(1, 13)
    ]
    inputs = tables([make_payment(1, 10, m) for m in months])
    flows_df = flows.beneficiary_flows(*inputs, flows.Period(months[0], months[-1]))
    assert rows(flows_df) == [("MG", m, 1, 0, 0, 0, 0, 0) for m in months[1:]]
    assert rows(flows.spend_change_breakdown(*inputs)) == [
        ("MG", m, 0, 0, 0, 0, 0) for m in months[1:]
    ]
    assert rows(flows.cohort_retention(*inputs)) == [
        ("MG", months[0], m, 1, 1, 100) for m in months
    ]


def test_reregistering_profile_function_does_not_leak_views(spark, tables):
    profiles.register_profile_function(*tables(), name="again")
    view_count = len(spark.catalog.listTables())
    profiles.register_profile_function(*tables(), name="again")
    assert len(spark.catalog.listTables()) == view_count
