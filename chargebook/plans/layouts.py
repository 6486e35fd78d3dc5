"""Jobs that optimize a ledger's storage layout for an access pattern, and lookups that use it.

Layouts do not change row values, and every job and report works with any layout.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit

from chargebook.operators.accounts import arranged_accounts
from chargebook.operators.probing import KeySet
from chargebook.schemas import CHARGE_DISPUTES, declared_table
from chargebook.session import run_concurrently
from chargebook.sources.buckets import arrange_by_member
from chargebook.sources.ledger import Ledger, read_table
from chargebook.sources.scratch import materialize_lookup

_MEMBER_TABLES = ("members", "charges", "payments", "statements")
# Columns added to each dispute from its charge and from the tables that the charge references.
_CHARGE_DETAILS = [
    "member_no",
    "provider_no",
    "statement_no",
    "charge_amt",
    "charge_dt",
]
_PARENT_DETAILS = {
    "members": "lastname",
    "providers": "provider_name",
    "statements": "due_dt",
}


def store_ledger_by_member(
    spark: SparkSession,
    ledger_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket members, charges, payments and statements by member, and return an account summary.

    With this layout, the audit and the member and region summaries avoid shuffling stored rows,
    even after posting and billing. The `photograph` column is dropped. The summary has one row per
    `member_no` found in any of the tables, plus one for all rows with a null `member_no`.
    """
    draft = Ledger.open(spark, ledger_dir).draft(output_dir, "layout by member")
    tables = {name: draft.table(name).drop("photograph") for name in _MEMBER_TABLES}
    arrange_by_member(draft, tables, buckets)
    return arranged_accounts(draft.publish()).select(
        "member_no",
        (col("member_count") > 0).alias("is_member"),
        "region_no",
        col("curr_balance").cast("bigint"),
        *["charge_count", "payment_count", "statement_count"],
        *["total_charges", "total_payments", "total_billed", "last_payment_dt"],
        col("is_wrong").eqNullSafe(True).alias("balance_mismatch"),
    )


def store_tables_by_key(
    spark: SparkSession,
    ledger_dir: str,
    tables: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Write declared tables sorted by key, and return the key range of each file.

    A lookup then reads one page per key. Without sorting it reads a whole row group, selected
    using the Bloom filters that the library writes to every file.
    """
    ledger = _write_sorted_by_key(Ledger.open(spark, ledger_dir), tables, output_dir)
    key_dfs = (
        ledger.table(name).select(
            lit(name).alias("table_name"),
            input_file_name().alias("file"),
            col(declared_table(name).key).try_cast("bigint").alias("key"),
        )
        for name in tables
    )
    by_file = reduce(DataFrame.unionByName, key_dfs).groupBy("table_name", "file")
    return by_file.agg(F.min("key").alias("min_key"), F.max("key").alias("max_key"))


def look_up_rows(
    spark: SparkSession, ledger_dir: str, table_name: str, keys: Sequence[int]
) -> DataFrame:
    """Return the rows of a declared table that match the given keys."""
    batch = spark.createDataFrame(zip(keys), f"{declared_table(table_name).key} long")
    return get_rows_by_keys(Ledger.open(spark, ledger_dir), table_name, batch)


def get_rows_by_keys(ledger: Ledger, table_name: str, batch: DataFrame) -> DataFrame:
    """Return the rows of a declared table whose key appears in `batch`.

    `batch` can be any size and must have a column named after the table's key.
    """
    return ledger.look_up(table_name, KeySet.of(batch, declared_table(table_name).key))


def describe_disputes(
    spark: SparkSession, ledger_dir: str, disputes_dir: str | None = None
) -> DataFrame:
    """Enrich `charge_disputes` with each charge and its member, provider and statement.

    `found` indicates whether the charge exists. Null or unmatched join keys yield null columns.
    """
    ledger = Ledger.open(spark, ledger_dir)
    disputes = read_table(spark, disputes_dir or ledger_dir, CHARGE_DISPUTES)

    def build_lookup(name: str, batch: DataFrame, *columns: str) -> DataFrame:
        matched = get_rows_by_keys(ledger, name, batch)
        return materialize_lookup(matched.select(declared_table(name).key, *columns))

    charges = build_lookup("charges", disputes, *_CHARGE_DETAILS)
    enriched = disputes.join(
        charges.withColumn("found", lit(True)), "charge_no", "left"
    )
    lookups = [
        partial(build_lookup, name, charges, column)
        for name, column in _PARENT_DETAILS.items()
    ]
    for parents in run_concurrently(spark, lookups):
        enriched = enriched.join(parents, parents.columns[0], "left")
    charge_exists = col("found").isNotNull().alias("found")
    detail_columns = *_CHARGE_DETAILS, *_PARENT_DETAILS.values()
    return enriched.select("dispute_no", "charge_no", charge_exists, *detail_columns)


def look_up_disputed_charges(
    spark: SparkSession,
    ledger_dir: str,
    disputes_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write key-sorted copies of the four lookup tables, then run `describe_disputes` on them."""
    tables = ["charges", *_PARENT_DETAILS]
    ledger = _write_sorted_by_key(Ledger.open(spark, ledger_dir), tables, output_dir)
    return describe_disputes(spark, ledger.folder, disputes_dir or ledger_dir)


def _write_sorted_by_key(
    ledger: Ledger, tables: Sequence[str], output_dir: str | None
) -> Ledger:
    draft = ledger.draft(output_dir, "layout by key")
    for table in map(declared_table, tables):
        draft.replace(table.name, ledger.table(table.name).orderBy(table.key))
    return draft.publish()
