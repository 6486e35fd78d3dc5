"""Schemas, string widths and foreign keys for the ledger tables and their input sources."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(19, 4)
TOTAL_TYPE = DecimalType(29, 4)


class SchemaError(ValueError):
    """Raised when a table or column is missing, or a stored type conflicts with the declared one."""


class Padding(Enum):
    """How trailing spaces in a string value are handled."""

    KEPT = auto()  # preserved up to the column width, e.g. for names
    TRIMMED = auto()  # always stripped, e.g. for codes
    COUNTED = (
        auto()
    )  # preserved; the value is rejected if they push it over the column width
    VERBATIM = auto()  # preserved even beyond the column width


@dataclass(frozen=True)
class Field:
    name: str
    data_type: DataType
    width: int | None = None
    padding: Padding | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def allowing_nulls(self) -> Self:
        return replace(
            self, fields=tuple(replace(field, required=False) for field in self.fields)
        )

    def verbatim(self) -> Self:
        """Return the definition for reading back a copy, with padding intact and 64-bit balances."""

        def to_verbatim_field(field: Field) -> Field:
            if field.name == "curr_balance":
                return replace(field, data_type=LongType())
            return replace(field, padding=Padding.VERBATIM) if field.width else field

        return replace(self, fields=tuple(map(to_verbatim_field, self.fields)))

    def reading_schema(self, stored_schema: StructType) -> StructType:
        """Validate the stored schema and return the schema to read the files with.

        Validation is needed because Spark silently reads a missing Parquet column as nulls.
        Integers are read as the wider of their stored and declared types, because posting can
        take a balance beyond 32 bits. Undeclared columns pass through, so that rewriting a
        table never drops them.
        """
        types = {field.name: field.dataType for field in stored_schema}
        for field in self.fields:
            stored_type = types.get(field.name)
            if stored_type is None:
                raise SchemaError(f"Table {self.name} has no column {field.name}")
            if {stored_type, field.data_type} == {IntegerType(), LongType()}:
                types[field.name] = LongType()
            elif _is_read_compatible(stored_type, field.data_type):
                types[field.name] = field.data_type
            else:
                raise SchemaError(
                    f"Column {self.name}.{field.name} is {stored_type.simpleString()}, "
                    f"expected {field.data_type.simpleString()}"
                )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key whose child column has the same name as the parent's primary key."""

    child: Table
    parent: Table
    cascades: bool = False

    @property
    def column(self) -> str:
        return self.parent.key


def _is_read_compatible(stored: DataType, declared: DataType) -> bool:
    """Return whether the stored type can be read as the declared type.

    Narrower decimals are widened losslessly, and timezone-aware timestamps are read as UTC.
    """
    if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
        return (
            0 <= declared.scale - stored.scale <= declared.precision - stored.precision
        )
    return stored == declared or (stored, declared) == (
        TimestampType(),
        TimestampNTZType(),
    )


def _long_field(name: str) -> Field:
    return Field(name, LongType())


def _key_field(name: str) -> Field:
    return Field(name, LongType(), required=True)


def _amount_field(name: str) -> Field:
    return Field(name, AMOUNT_TYPE)


def _datetime_field(name: str) -> Field:
    return Field(name, TimestampNTZType())


def _text_field(name: str, width: int) -> Field:
    return Field(name, StringType(), width, Padding.KEPT)


def _code_field(name: str, width: int = 2) -> Field:
    return Field(name, StringType(), width, Padding.TRIMMED)


def _table(name: str, fields: Iterable[Field]) -> Table:
    return Table(name, tuple(fields))


def _dimension(name: str, fields: Iterable[Field]) -> Table:
    return _table(name, (replace(field, required=True) for field in fields))


CONTACT_FIELDS = (
    _text_field("street", 15),
    _text_field("city", 15),
    _code_field("state_prov"),
    _code_field("country"),
    _code_field("mail_code", 10),
    _code_field("phone_no", 13),
)
CONTACT_COLUMNS = [field.name for field in CONTACT_FIELDS]

REGIONS = _dimension(
    "regions",
    [
        _key_field("region_no"),
        _text_field("region_name", 15),
        *CONTACT_FIELDS,
        _code_field("region_code"),
    ],
)
CATEGORIES = _dimension(
    "categories",
    [
        _key_field("category_no"),
        _text_field("category_desc", 31),
        _code_field("category_code"),
    ],
)
STATUSES = _dimension(
    "statuses", [_code_field("status_code"), _text_field("status_desc", 31)]
)
CORPORATIONS = _dimension(
    "corporations",
    [
        _key_field("corp_no"),
        _text_field("corp_name", 31),
        *CONTACT_FIELDS,
        _datetime_field("expr_dt"),
        _long_field("region_no"),
        _code_field("corp_code"),
    ],
)
# Only providers have mail_code before country, which matters because dumps are positional.
PROVIDERS = _dimension(
    "providers",
    [
        _key_field("provider_no"),
        _text_field("provider_name", 15),
        _text_field("street", 15),
        _text_field("city", 15),
        _code_field("state_prov"),
        _code_field("mail_code", 10),
        _code_field("country"),
        _code_field("phone_no", 13),
        _datetime_field("issue_dt"),
        _datetime_field("expr_dt"),
        _long_field("region_no"),
        _code_field("provider_code"),
    ],
)
MEMBERS = _table(
    "members",
    [
        _key_field("member_no"),
        _text_field("lastname", 15),
        _text_field("firstname", 15),
        _code_field("middleinitial", 1),
        *CONTACT_FIELDS,
        _long_field("corp_no"),
        _long_field("region_no"),
        _datetime_field("issue_dt"),
        _datetime_field("expr_dt"),
        Field("prev_balance", IntegerType()),
        Field("curr_balance", IntegerType()),
        _code_field("member_code"),
    ],
)
CHARGES = _table(
    "charges",
    [
        _key_field("charge_no"),
        _long_field("member_no"),
        _long_field("provider_no"),
        _long_field("category_no"),
        _amount_field("charge_amt"),
        _datetime_field("charge_dt"),
        _code_field("charge_code"),
        _long_field("statement_no"),
    ],
)
PAYMENTS = _table(
    "payments",
    [
        _key_field("payment_no"),
        _long_field("member_no"),
        _amount_field("payment_amt"),
        _datetime_field("payment_dt"),
        _code_field("payment_code"),
        _long_field("statement_no"),
    ],
)
STATEMENTS = _table(
    "statements",
    [
        _key_field("statement_no"),
        _long_field("member_no"),
        _datetime_field("statement_dt"),
        _datetime_field("due_dt"),
        _amount_field("statement_amt"),
        _code_field("statement_code", 3),
    ],
)

LEDGER_TABLES = (
    REGIONS,
    CATEGORIES,
    CORPORATIONS,
    PROVIDERS,
    MEMBERS,
    CHARGES,
    PAYMENTS,
    STATEMENTS,
)

DECLARED_TABLES = {table.name: table for table in (*LEDGER_TABLES, STATUSES)}

FOREIGN_KEYS = (
    ForeignKey(CORPORATIONS, REGIONS, cascades=True),
    ForeignKey(PROVIDERS, REGIONS, cascades=True),
    ForeignKey(MEMBERS, REGIONS),
    ForeignKey(MEMBERS, CORPORATIONS),
    ForeignKey(CHARGES, MEMBERS),
    ForeignKey(CHARGES, PROVIDERS),
    ForeignKey(CHARGES, CATEGORIES),
    ForeignKey(CHARGES, STATEMENTS),
    ForeignKey(PAYMENTS, MEMBERS),
    ForeignKey(PAYMENTS, STATEMENTS),
    ForeignKey(STATEMENTS, MEMBERS),
)

# A call is a request to change the ledger. `seq` orders calls across all three logs.
_CALL_FIELDS = (_key_field("seq"), _datetime_field("called_at"))

MEMBER_CALLS = _table("member_calls", [*_CALL_FIELDS, *MEMBERS.fields])
CONTACT_CALLS = _table(
    "contact_calls", [*_CALL_FIELDS, _long_field("member_no"), *CONTACT_FIELDS]
)
POSTING_CALLS = _table(
    "posting_calls",
    [
        *_CALL_FIELDS,
        Field("kind", StringType()),
        _long_field("entry_no"),
        _long_field("member_no"),
        _long_field("provider_no"),
        _long_field("category_no"),
        _amount_field("amount"),
        _datetime_field("entry_dt"),
        _code_field("entry_code"),
        _long_field("statement_no"),
    ],
)

CALL_LOGS = (MEMBER_CALLS, CONTACT_CALLS, POSTING_CALLS)

RAW_LINES = _table(
    "raw_lines",
    [
        Field("file_name", StringType()),
        Field("line_no", IntegerType()),
        Field("line_text", StringType()),
    ],
)
CHARGE_EXPORT = _table(
    "exported_charges",
    [
        _key_field("charge_no"),
        _long_field("member_no"),
        _long_field("provider_no"),
        _long_field("category_no"),
        _datetime_field("charge_dt"),
        _amount_field("charge_amt"),
        Field("charge_code", StringType(), 2, Padding.COUNTED),
    ],
)
DAILY_FACTORS = _table(
    "daily_factors",
    [
        Field("day", DateType()),
        Field("factor", StringType()),
        Field("value", DoubleType()),
    ],
)
CHARGE_DISPUTES = _table(
    "charge_disputes",
    [
        _key_field("dispute_no"),
        _long_field("charge_no"),
        _datetime_field("opened_dt"),
        Field("outcome", StringType()),
    ],
)

# Table definitions keyed by the names used in SQL dumps.
DUMP_TABLES = {
    "region": REGIONS,
    "category": CATEGORIES,
    "status": STATUSES,
    "corporation": CORPORATIONS,
    "provider": PROVIDERS,
    "member": MEMBERS,
    "charge": CHARGES,
    "payment": PAYMENTS,
    "statement": STATEMENTS,
}
DUMPED_LEDGER_TABLES = {
    name: t for name, t in DUMP_TABLES.items() if t in LEDGER_TABLES
}


def declared_table(name: str) -> Table:
    if name not in DECLARED_TABLES:
        raise SchemaError(f"{name} is none of the tables {', '.join(DECLARED_TABLES)}")
    return DECLARED_TABLES[name]
