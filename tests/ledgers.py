"""Builders for small test ledgers. All names, amounts and malformed files are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chargebook import schemas

TABLES = {
    table.name: table
    for table in (
        *schemas.LEDGER_TABLES,
        schemas.MEMBER_CALLS,
        schemas.CONTACT_CALLS,
        schemas.POSTING_CALLS,
        schemas.RAW_LINES,
        schemas.DAILY_FACTORS,
        schemas.CHARGE_DISPUTES,
    )
}


def make_records(columns: str, *rows: tuple | int) -> list[dict]:
    """Build dicts from space-separated column names and positional row values."""
    names = columns.split()
    return [
        dict(zip(names, row if len(names) > 1 else [row], strict=True)) for row in rows
    ]


def write_rows(path: Path, table: schemas.Table, rows: list[dict]) -> None:
    """Write one Parquet file. Omitted columns are null, or a placeholder if they are required."""
    schema = to_arrow_schema(table.struct)
    columns = [
        [
            _cast_value(row.get(field.name, _get_placeholder(field)), column.type)
            for row in rows
        ]
        for field, column in zip(table.fields, schema)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path, row_group_size=5000)


def write_tables(ledger_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write a ledger with its call logs and raw lines. Omitted tables are written empty."""
    for name, table in TABLES.items():
        write_rows(ledger_dir / f"{name}.parquet", table, rows_by_table.pop(name, []))
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(ledger_dir)


def read_tables(ledger_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{ledger_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }


def make_raw_lines(file_name: str, *lines: str) -> list[dict]:
    rows = [(file_name, line_no, text) for line_no, text in enumerate(lines, start=1)]
    return make_records("file_name line_no line_text", *rows)


def _get_placeholder(field: schemas.Field) -> object:
    placeholders = {"string": "", "bigint": 1, "timestamp_ntz": "2020-01-01"}
    return placeholders[field.data_type.simpleString()] if field.required else None


def _cast_value(value: object, column_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(column_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(column_type):
        return datetime.fromisoformat(value)
    return value


def make_example_tables() -> dict[str, list[dict]]:
    """Build a ledger of four members and twelve entries, small enough to verify by hand."""
    return {
        "regions": make_records("region_no", 1, 2, 3),
        "categories": make_records("category_no", 1, 2, 3),
        "corporations": make_records("corp_no region_no", (1, 1), (2, 3)),
        "providers": make_records("provider_no region_no", (1, 2), (2, 3)),
        "members": make_records(
            "member_no region_no corp_no curr_balance",
            *[(1, 1, 1, 130), (2, 1, None, 5), (3, 2, 2, None), (4, 2, 2, 0)],
        ),
        "charges": make_records(
            "charge_no member_no provider_no category_no charge_amt charge_dt statement_no",
            (1, 1, 1, 1, 100, "2024-10-31 23:59:59", 1),
            (2, 1, 1, 1, 60, "2024-11-01", None),
            (3, 1, 2, 2, 90, "2024-11-20", None),
            (4, 2, 2, 2, 40, "2024-11-05", None),
            (5, 3, 1, 1, -20, "2024-10-10", None),
            (6, 99, 1, 1, 7, "2024-11-02", None),
        ),
        "payments": make_records(
            "payment_no member_no payment_amt payment_dt",
            *[
                (1, 1, 50, "2024-09-10"),
                (2, 1, 70, "2024-12-01"),
                (3, 98, 1, "2024-11-03"),
            ],
        ),
        "statements": make_records(
            "statement_no member_no statement_amt statement_dt",
            *[
                (1, 1, 100, "2024-10-31"),
                (2, 1, 10, "2024-09-30"),
                (3, 97, 1, "2024-10-31"),
            ],
        ),
    }


_ROW_COUNTS = {
    "region_no": 5,
    "category_no": 6,
    "corp_no": 25,
    "provider_no": 30,
    "member_no": 60,
    "charge_no": 400,
    "payment_no": 60,
    "statement_no": 45,
}
_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "é😀",
    "b ",
    "NULL",
    "it's",
    "\\",
    '";',
    "\t",
    "(x),",
    "c" + " " * 40,
]
_AMOUNTS = [
    "0",
    "0.5",
    "-0.5",
    "0.495",
    "0.005",
    "-0.004",
    "10",
    "10",
    "10",
    "-25.5",
    "1234.5678",
]
_LARGE_AMOUNTS = ["99999999.995", "99999999.9949", "-100000000", "400000000000"]
# The last timestamp falls in the DST gap of the test session's time zone.
_TIMESTAMPS = [
    "2024-10-31 23:59:59",
    "2024-11-01",
    "2024-11-15 23:59:59",
    "2024-03-10 02:55:00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a ledger with nulls, ties, orphaned keys, boundary values and malformed files.

    Foreign keys are skewed: about a third of the references point to key 1.
    """
    rng = _RandomDataGenerator(seed)
    tables = {
        table.name: [{**rng.row(table), table.key: key} for key in rng.keys(table.key)]
        for table in schemas.LEDGER_TABLES
    }
    tables["member_calls"] = rng.calls(schemas.MEMBER_CALLS, 80)
    tables["contact_calls"] = rng.calls(schemas.CONTACT_CALLS, 200)
    tables["posting_calls"] = rng.calls(schemas.POSTING_CALLS, 700)
    dump_lines = [line for name in schemas.DUMP_TABLES for line in rng.dump(name)]
    tables["raw_lines"] = [*dump_lines, *rng.export("b c+d%.csv"), *rng.export("a.csv")]
    disputed = [
        None,
        *(rng.row(schemas.CHARGES, as_input=True)["charge_no"] for _ in range(90)),
    ]
    tables["charge_disputes"] = make_records(
        "dispute_no charge_no", *enumerate(disputed)
    )
    factor_values = {
        "a": [0.0, 1.5, -2e6, None, math.nan, math.inf],
        "A ": [7.0],
        "": [None],
    }
    days = [date(2022, 5, 1) + timedelta(offset) for offset in range(0, 1000, 2)]
    factors = [
        (day, name, rng.choice(values))
        for name, values in factor_values.items()
        for day in days
    ]
    tables["daily_factors"] = make_records(
        "day factor value", *factors, (days[99], "once", 1.0)
    )
    return tables


class _RandomDataGenerator(random.Random):
    def keys(self, column: str) -> list[int]:
        return [*range(1, _ROW_COUNTS[column]), 2**33]

    def row(self, table: schemas.Table, as_input: bool = False) -> dict:
        return {field.name: self._value(field, as_input) for field in table.fields}

    def calls(self, log_table: schemas.Table, count: int) -> list[dict]:
        rows = [
            {
                **self.row(log_table, as_input=True),
                "seq": seq,
                "called_at": self._moment(),
            }
            for seq in self.sample(range(1000), count)
        ]
        return [*rows, *self.choices(rows, k=count // 10), *[rows[0]] * (count // 2)]

    def dump(self, name: str) -> list[dict]:
        def to_sql_literal(value: object) -> str:
            if isinstance(value, str | datetime):
                quote = self.choice(["''", "\\'"])
                text = (
                    str(value)
                    .replace("\\", "\\\\")
                    .replace("'", quote)
                    .replace("\t", "\\t")
                )
                return f"'{text}'"
            return "NULL" if value is None else str(value)

        def make_insert() -> str:
            rows = [
                self._spelled(schemas.DUMP_TABLES[name], to_sql_literal)
                for _ in range(25)
            ]
            return f"INSERT INTO `{name}` VALUES {','.join(f'({",".join(r)})' for r in rows)};"

        lines = [
            f"-- {make_insert()}",
            make_insert(),
            "",
            make_insert().replace("),(", ") (", 1),
            make_insert()[:-9],
        ]
        return make_raw_lines(f"{name}.sql", *lines)

    def export(self, file_name: str) -> list[dict]:
        def to_csv_field(value: object) -> str:
            if value is None:
                return self.choice(["", "\\N"])
            is_quoted = isinstance(value, str) or self.random() < 0.3
            return (
                '"' + str(value).replace('"', '""') + '"' if is_quoted else str(value)
            )

        lines = [
            ";".join(self._spelled(schemas.CHARGE_EXPORT, to_csv_field))
            for _ in range(90)
        ]
        malformed = [
            "",
            " ",
            '901;1;1;1;;1;"a',
            '902;1;1;1;;1;a"',
            '903;"";1;1;;1;',
            "904;;;;;;",
        ]
        return make_raw_lines(file_name, "header", *lines, *malformed, *lines[:5])

    def _spelled(self, table: schemas.Table, serialize) -> list[str]:
        values = [serialize(value) for value in self.row(table, as_input=True).values()]
        if self.random() < 0.15:
            malformed = [
                " 1",
                "+1",
                "1e3",
                "1.23456",
                "9" * 19,
                "2023-02-29 00:00:00",
                "2024-01-01",
            ]
            values[self.randrange(len(values))] = serialize(self.choice(malformed))
        return self.choices([values, values[1:], [*values, "1"]], [30, 1, 1])[0]

    def _value(self, field: schemas.Field, as_input: bool) -> object:
        if field.name == "kind":
            return self.choices(["charge", "payment", "Charge"], [10, 10, 1])[0]
        if (as_input or not field.required) and self.random() < (
            0.02 if field.required else 0.05
        ):
            avoid_null_balance = field.name == "amount" and self.random() < 0.9
            return Decimal("0.5") if avoid_null_balance else None
        if field.width:
            valid_texts = [
                text for text in _TEXTS if len(text.rstrip(" ")) <= field.width
            ]
            texts = [
                self.choice(valid_texts),
                "w" * field.width,
                "w" * (field.width + 1),
            ]
            return self.choices(texts, [40, 5, 1])[0]
        if field.data_type == schemas.AMOUNT_TYPE:
            return Decimal(
                self.choice(_LARGE_AMOUNTS if self.random() < 0.03 else _AMOUNTS)
            )
        if field.name.endswith(("_dt", "_at")):
            return self._moment()
        if field.name.endswith("_balance"):
            return self.randint(-2, 10)
        upper_bound = _ROW_COUNTS.get(field.name, 1000) * (1.4 if as_input else 1.1)
        return 1 if self.random() < 1 / 3 else self.randint(1, int(upper_bound))

    def _moment(self) -> datetime:
        if self.random() < 0.5:
            offset = timedelta(seconds=self.choice([0, 0, 1, 600, 1201]))
            return datetime.fromisoformat(self.choice(_TIMESTAMPS)) + offset
        return datetime(2022, 6, 1) + timedelta(
            days=self.randrange(930), hours=self.randrange(24)
        )
