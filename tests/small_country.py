"""Synthetic data for a fictional country, small enough to verify every report by hand."""

from tests.support import month, with_payment_ids, offered, make_payment

MUNICIPALITIES = [
    (10, "ALFA", "MG"),
    (11, "BETA", "MG"),
    (12, "GAMA", "MG"),
    (20, "ALFA", "BA"),
    (30, "DELTA", "DF"),
]
PERSONS = [(person_id, f"P{person_id}", None) for person_id in range(1, 7)]
PAYMENTS = [
    *(make_payment(1, 10, reference_month) for reference_month in range(1, 7)),
    make_payment(1, 10, month(12, 2023), payroll=1),
    make_payment(2, 10, 1, "700"),
    make_payment(2, 10, 2, "3000", payroll=3),
    make_payment(2, 11, 6, "700.01"),
    make_payment(3, 11, 1, "500"),
    make_payment(4, 20, 1, "400"),
    make_payment(4, 20, 6, "400"),
    make_payment(5, 20, 6, "1600"),
    make_payment(6, 30, 3, "2400"),
]
TABLES = {
    "municipalities": MUNICIPALITIES,
    "persons": PERSONS,
    "payments": with_payment_ids(PAYMENTS),
}

# The July batch adds a seventh month for person 1, a new person paid twice, and an interstate move.
JULY_PERSONS = [(7, "P7", None, None)]
JULY_PAYMENTS = [
    offered(1, 10, 7),
    offered(7, 10, 7),
    offered(7, 10, 7),
    offered(3, 20, 7),
]
