"""Explicit schemas and constraints for the input tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MUNICIPALITIES = _build_schema(municipality_id=ID, municipality_name=TEXT, state=TEXT)
PERSONS = _build_schema(person_id=ID, person_name=TEXT, tax_id=TEXT)

# payroll_month is the month a payment was made in, reference_month the month it is owed for.
PAYMENTS = _build_schema(
    payment_id=ID,
    payroll_month=DATE,
    reference_month=DATE,
    municipality_id=ID,
    person_id=ID,
    amount=AMOUNT,
)

# The fields of a raw extract, in file order.
STAGING = _build_schema(
    payroll_month=TEXT,
    reference_month=TEXT,
    state=TEXT,
    municipality_id=TEXT,
    municipality_name=TEXT,
    tax_id=TEXT,
    person_id=TEXT,
    person_name=TEXT,
    amount=TEXT,
)

_ENTERED_AT = StructField("entered_at", TimestampNTZType())
NEW_PERSONS = StructType([*PERSONS, _ENTERED_AT])
NEW_PAYMENTS = StructType([*PAYMENTS[1:], _ENTERED_AT])

# Payment attributes, excluding the surrogate key assigned on insert.
PAYMENT_VALUE_COLUMNS = tuple(PAYMENTS.names[1:])

# Maximum length of each string column, in code points.
MAX_LENGTH = {"state": 2, "municipality_name": 100, "person_name": 150, "tax_id": 14}

# All other columns of the three star schema tables are required.
OPTIONAL_COLUMNS = ("tax_id",)

STAR_TABLES = {
    "municipalities": MUNICIPALITIES,
    "persons": PERSONS,
    "payments": PAYMENTS,
}
PRIMARY_KEY = {
    table: table_schema.names[0] for table, table_schema in STAR_TABLES.items()
}

TABLES = {
    **STAR_TABLES,
    "staging_payments": STAGING,
    "extract_lines": _build_schema(file_name=TEXT, line_no=ID, line_text=TEXT),
    "new_persons": NEW_PERSONS,
    "new_payments": NEW_PAYMENTS,
    "person_id_changes": _build_schema(old_person_id=ID, new_person_id=ID),
    "municipality_id_changes": _build_schema(
        old_municipality_id=ID, new_municipality_id=ID
    ),
    "person_deletes": _build_schema(request_id=ID, person_id=ID),
    "municipality_deletes": _build_schema(request_id=ID, municipality_id=ID),
}
