"""Small random edge-case tables with ties, nulls, duplicates, orphan rows and extreme values.

All data is synthetic, including the deliberately corrupted text.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from random import Random

from stipend.schema import STAGING
from tests.support import month, with_payment_ids

MUNICIPALITIES = [
    (5403, "UBERLANDIA", "MG"),
    (1, "UBERLANDIA", "MG"),
    (2, "BELO HORIZONTE", "MG"),
    (3, "Uberlandia", "MG"),
    (4, "UBERLANDIA", "BA"),
    (5, "BELO HORIZONTE", "PA"),
    (6, "BRASILIA", "DF"),
    (0, "", ""),
    (-(2**63), "\U0001d400", "mg"),
    (2**63 - 1, "\uff21", "mg"),
    *(
        (municipality_id, f"TOWN {municipality_id}", "SE")
        for municipality_id in range(10, 22)
    ),
    (30, "NEVER PAID", "MG"),
    (31, "NEVER PAID", "RR"),
]
PAYMENT_MUNICIPALITY_IDS = (
    [5403] * 12 + [1, 2, 4] * 2 + [row[0] for row in MUNICIPALITIES[:-2]] + [99]
)
PERSON_IDS = [-(2**63), -1, 0, *range(1, 45), 2**63 - 1]
INCOMING_PERSON_IDS = [*PERSON_IDS[::4], *range(100, 115)]
PAYROLL_MONTHS = [month(4), month(5), date(2024, 5, 31), month(6), month(12, 2023)]
REFERENCE_MONTHS = [*map(month, range(1, 8))] * 3 + [
    date(2024, 1, 15),
    date(2024, 6, 30),
    date(2024, 12, 31),
    date(2023, 12, 31),
    month(1, 2023),
    month(11, 2023),
    month(12, 2022),
    month(1, 2025),
]
AMOUNTS = [
    *map(Decimal, ["600"] * 8 + ["700", "700.01", "0", "-600", "0.01", "1200", "6000"])
]
NAMES = [
    "ANA LIMA",
    "ana  lima ",
    "ANA LIMA",
    "ÂNA",
    "A\u0302NA",
    "",
    'O"NEIL; JR',
    "é" * 150,
]
TAX_IDS = [None, "", "***.000.001-**", "***.000.002-**", " "]
ENTRY_TIMESTAMPS = [
    datetime(2024, 7, 7, 23, 59, 59),
    datetime(2024, 7, 8),
    datetime(2024, 7, 8),
]

EDGE_CASE_DATES = [
    "2024-1-1",
    " 2024-02-29 ",
    "2023-02-29",
    "202402",
    "2024-01",
    "2024-01-01T00",
    "",
]
EDGE_CASE_IDS = ["", " ", " 0042 ", "+5403", "-0", "4.0", "1e2", "\t7", "7\n", "\u0663"]
EDGE_CASE_IDS += [str(2**63), "9" * 60]
EDGE_CASE_VALUES = {
    "payroll_month": [*EDGE_CASE_DATES, "0000-01-01", "12024-01-01"],
    "reference_month": [*EDGE_CASE_DATES, "0001-01-01", "1582-10-10", "9999-12-31"],
    "state": ["", "MGX", "\U0001d400\U0001d400", "mg"],
    "municipality_id": EDGE_CASE_IDS,
    "municipality_name": ["", "x" * 100, "x" * 101, " UBERLANDIA"],
    "tax_id": ["1" * 14, "1" * 15],
    "person_id": EDGE_CASE_IDS,
    "person_name": ["x" * 151, "\U0001d400" * 150],
    "amount": [
        *("600,005", "-0,005", " +600.00 ", "1.234,56", "600,", ",5", "1e3", "NaN", ""),
        *(
            "99999999,994",
            "99999999,995",
            "-99999999,995",
            "9" * 50,
            "0,00" + "4" + "9" * 45,
        ),
    ],
}


def _make_extract_line(rng: Random, row: Sequence[str | None]) -> str:
    fields = [(value or "").replace("\n", "") for value in row]
    quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    line = ";".join(rng.choice([fields, quoted, quoted]))
    malformed_lines = [
        line[:-2],
        line + line,
        line + ";",
        line.replace(";", ","),
        " " + line,
        "",
        " ",
    ]
    return rng.choice([line] * 25 + malformed_lines)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    pick = rng.choice

    def make_dirty_rows(count: int, make_row: Callable[[], tuple]) -> list[tuple]:
        generated_rows = [
            tuple(pick([value] * 24 + [None]) for value in make_row())
            for _ in range(count)
        ]
        return generated_rows + rng.sample(generated_rows, count // 5)

    def make_payment(person_ids: Sequence[int]) -> tuple:
        return (
            pick(PAYROLL_MONTHS),
            pick(REFERENCE_MONTHS),
            pick(PAYMENT_MUNICIPALITY_IDS),
            pick(person_ids),
            pick(AMOUNTS),
        )

    def make_staging_row() -> tuple:
        payroll_month, reference_month, municipality_id, person_id, amount = pick(
            [pick(stored_payments), make_payment(INCOMING_PERSON_IDS)]
        )
        _, name, state = pick(MUNICIPALITIES[:7])
        values = (
            payroll_month,
            reference_month,
            state,
            municipality_id,
            name,
            pick(TAX_IDS),
            person_id,
            pick(NAMES),
            amount,
        )
        row = dict(
            zip(
                STAGING.names,
                (None if value is None else str(value) for value in values),
            )
        )
        if payroll_month != month(6) and rng.random() < 0.6:
            for column in rng.sample(STAGING.names, pick([1, 1, 2])):
                row[column] = pick([None, *EDGE_CASE_VALUES[column]])
        return tuple(row.values())

    stored_payments = [
        make_payment([*PERSON_IDS[:30], *PERSON_IDS[:8], 999]) for _ in range(450)
    ]
    stored_payments += [
        *rng.sample(stored_payments, 30),
        (month(1), month(1, 2023), 4, 5, Decimal("99999999.99")),
    ]
    staging_rows = [make_staging_row() for _ in range(500)] + [
        tuple(STAGING.names),
        (None,) * 9,
    ]
    lines = [
        _make_extract_line(rng, row)
        for row in [*staging_rows[:200], *staging_rows[-2:] * 3]
    ]
    person_ids = [*PERSON_IDS, *range(200, 280)]
    municipality_ids = [*PAYMENT_MUNICIPALITY_IDS, *[30, 31] * 15, *range(50, 70)]
    return {
        "municipalities": MUNICIPALITIES,
        "persons": [
            (person_id, pick(NAMES), pick(TAX_IDS)) for person_id in PERSON_IDS
        ],
        "payments": with_payment_ids(stored_payments),
        "staging_payments": staging_rows + staging_rows[:40],
        "extract_lines": [
            (pick(["a.csv", "b c+d%20.csv", "_é=1:2.csv", "007"]), line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ],
        "new_persons": make_dirty_rows(
            40,
            lambda: (
                pick(INCOMING_PERSON_IDS),
                pick([*NAMES, "x" * 151]),
                pick([*TAX_IDS, "1" * 15]),
                pick(ENTRY_TIMESTAMPS),
            ),
        ),
        "new_payments": make_dirty_rows(
            200, lambda: (*make_payment(INCOMING_PERSON_IDS), pick(ENTRY_TIMESTAMPS))
        ),
        "person_id_changes": [
            *make_dirty_rows(50, lambda: (pick(person_ids), pick(person_ids))),
            *[(40, 41), (41, 40), (42, 40), (43, 43)],
        ],
        "municipality_id_changes": make_dirty_rows(
            14, lambda: (pick(PAYMENT_MUNICIPALITY_IDS), pick(municipality_ids[-30:]))
        ),
        "person_deletes": make_dirty_rows(
            40, lambda: (rng.randrange(15), pick(person_ids[:60]))
        ),
        "municipality_deletes": make_dirty_rows(
            16, lambda: (rng.randrange(10), pick(municipality_ids))
        ),
    }
