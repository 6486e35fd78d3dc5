"""Jobs that export full tables as SQL dumps or CSV files, and restore tables from CSV.

Exports preserve every value exactly as stored, including trailing spaces and line breaks. Columns
outside the declared schema, such as photographs, are excluded.
"""

from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    count,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from chargebook.functions.dates import start_of_day
from chargebook.functions.money import coalesce_zero
from chargebook.functions.text import format_field, parse_field
from chargebook.operators.conform import NO_PROBLEM, conform, conforming, nonconforming
from chargebook.schemas import DUMPED_LEDGER_TABLES, Field, Table, declared_table
from chargebook.session import run_concurrently
from chargebook.sources import dumps, exports, files
from chargebook.sources.ledger import Draft, Ledger
from chargebook.sources.lines import read_lines, read_verbatim_lines
from chargebook.sources.scratch import materialize, materialize_lookup

DUMP_FOLDER = "dump_folder"
BACKUP_DIFFERENCES = "backup_differences"

# Number of checksum buckets for the initial comparison of a table with its restored copy.
_CHECKSUM_GROUPS = 2**12


def export_ledger_dumps(
    spark: SparkSession, ledger_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up a ledger as SQL dumps, verify them by restoring, and return the tuples read back.

    Each backup is written to a new directory under `dumps`. On completion, the `dump_folder` note
    records its path, and `backup_differences` holds rows found only in the ledger or only in the
    restored copy.
    """
    ledger = Ledger.open(spark, ledger_dir)
    draft = Draft.of_folder(spark, output_dir)
    folder = f"{draft.folder}/dumps/{draft.version:010}-{uuid4().hex}"
    tables = DUMPED_LEDGER_TABLES.items()
    scripts = {
        n: dumps.insert_statements(ledger.table(t.name), t, n) for n, t in tables
    }
    write_tasks = [
        partial(_write_text, script_df, folder, name, ".sql")
        for name, script_df in scripts.items()
    ]
    run_concurrently(spark, write_tasks)

    lines = read_lines(spark, folder, ".sql")
    diff_dfs = run_concurrently(
        spark, [partial(_diff_against_dump, ledger, lines, *t) for t in tables]
    )
    draft.replace(BACKUP_DIFFERENCES, reduce(DataFrame.unionByName, diff_dfs))
    draft.notes[DUMP_FOLDER] = folder
    draft.publish()
    return dumps.tuple_bodies(lines, spread=False).select(
        "table_name",
        substring_index("body", ",", 1).try_cast("bigint").alias("row_key"),
        concat(lit("("), "body", lit(")")).alias("tuple_text"),
    )


def export_table_to_csv(
    spark: SparkSession, ledger_dir: str, table_name: str, export_dir: str
) -> DataFrame:
    """Write a declared table as `<table>-<number>.csv` files and return column statistics."""
    table = declared_table(table_name)
    df = Ledger.open(spark, ledger_dir).table(table_name)
    write_csv(df, table, export_dir)
    return _compute_column_stats(df, table)


def write_csv(
    df: DataFrame, table: Table, export_dir: str, with_header: bool = True
) -> None:
    lines = exports.export_lines(df, table, with_header)
    _write_text(lines, export_dir, table.name, ".csv")


def load_table_from_csv(
    spark: SparkSession, input_dir: str, table_name: str, ledger_dir: str
) -> DataFrame:
    """Overwrite a declared table from a directory's `*.csv` files and return column statistics.

    A file that does not start with the table's header is rejected entirely and listed in
    `refused_<table>_files`. Its records, and any that fail schema validation, are written to
    `rejected_<table>_records`. If no file is accepted, an existing table is left unchanged.
    """
    table = declared_table(table_name).verbatim()
    lines = read_verbatim_lines(spark, input_dir, ".csv")
    headers_df = materialize_lookup(exports.check_headers(lines, table))
    records_df = materialize(exports.whole_records(lines, headers_df, table))

    draft = Draft.of_folder(spark, ledger_dir)
    if table.name not in draft.table_names or not conforming(headers_df).isEmpty():
        draft.replace(table.name, conforming(records_df).select(*table.columns))
    draft.replace(f"refused_{table.name}_files", nonconforming(headers_df, table))
    draft.replace(f"rejected_{table.name}_records", nonconforming(records_df, table))
    ledger = draft.publish()
    rejected_count = (
        ledger.table(f"rejected_{table.name}_records").agg(count("*")).scalar()
    )
    stats_df = _compute_column_stats(ledger.table(table.name), table)
    return stats_df.select(
        *stats_df.columns[:2],
        rejected_count.alias("refused_count"),
        *stats_df.columns[2:],
    )


def record_outcomes(spark: SparkSession, ledger_dir: str, table_name: str) -> DataFrame:
    """Return both the loaded rows and the rejected records from a table's CSV load.

    Rejected records include their `problem`, source location, raw text and leading key, if any.
    """
    ledger = Ledger.open(spark, ledger_dir)
    table = declared_table(table_name)
    first_field = btrim(substring_index("line_text", ";", 1), lit('"'))
    rejected_df = ledger.table(f"rejected_{table.name}_records")
    rejected_with_key_df = rejected_df.withColumn(
        table.key, parse_field(first_field, table.fields[0])
    )
    loaded_df = ledger.table(table.name).withColumn("problem", lit(NO_PROBLEM))
    return loaded_df.unionByName(rejected_with_key_df, allowMissingColumns=True)


def _write_text(lines: DataFrame, folder: str, stem: str, suffix: str) -> None:
    staging_dir = f"{folder}/_writing-{uuid4().hex}"
    lines.write.text(staging_dir)
    files.rename_part_files(lines.sparkSession, staging_dir, str(folder), stem, suffix)


def _diff_against_dump(
    ledger: Ledger, lines: DataFrame, name: str, table: Table
) -> DataFrame:
    tuples_df = dumps.dump_tuples(lines, name, spread=False).select("field_values")
    restored_df = conforming(
        materialize(conform(tuples_df, table.verbatim()).drop("field_values"))
    )
    sides = ((ledger.table(table.name), 1), (restored_df, -1))
    signed_dfs = (
        df.select(*table.columns, lit(sign).alias("sign")) for df, sign in sides
    )
    candidates_df = _filter_checksum_mismatches(
        reduce(DataFrame.union, signed_dfs), table
    )
    net_counts_df = candidates_df.groupBy(table.columns).agg(
        F.sum("sign").alias("lost")
    )
    return net_counts_df.where(col("lost") != 0).select(
        lit(name).alias("table_name"),
        col(table.key).alias("row_key"),
        when(col("lost") > 0, "ledger").otherwise("backup").alias("only_in"),
        dumps.tuple_text(table).alias("tuple_text"),
    )


def _filter_checksum_mismatches(signed: DataFrame, table: Table) -> DataFrame:
    """Return the rows in key buckets whose signed 128-bit digests do not sum to zero.

    Only per-bucket sums are shuffled, so an exact copy is verified without shuffling its rows.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [expr for name in table.columns for expr in (isnull(name), col(name))]
    digests = {f"digest_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in range(2)}
    digest_halves = (
        half for name in digests for half in (shiftright(name, 32), col(name) % 2**32)
    )
    is_mismatch = greatest(*[F.sum(half * col("sign")) != 0 for half in digest_halves])
    bucketed_df = signed.withColumn(
        "group", pmod(xxhash64(table.key), lit(_CHECKSUM_GROUPS))
    )
    comparison_df = (
        bucketed_df.withColumns(digests)
        .groupBy("group")
        .agg(is_mismatch.alias("is_unequal"))
    )
    mismatched_buckets = [
        row["group"] for row in comparison_df.where("is_unequal").collect()
    ]
    return bucketed_df.where(col("group").isin(mismatched_buckets)).drop("group")


def _compute_column_stats(df: DataFrame, table: Table) -> DataFrame:
    """Compute control totals for each declared column, for reconciling a table with its copy."""

    def to_numeric_measure(field: Field) -> Column:
        value = length(field.name) if field.width else col(field.name)
        if field.data_type == TimestampNTZType():
            value = (value - start_of_day(date(1970, 1, 1))).cast("bigint")
        return value.cast("decimal(28,4)").alias("size")

    cells = [
        struct(format_field(field).alias("value"), to_numeric_measure(field))
        for field in table.fields
    ]
    agg_exprs = {
        "loaded_count": F.sum("rows"),
        "null_count": F.sum(when(col("value").isNull(), col("rows"))),
        "distinct_count": count("value"),
        "value_total": F.sum("size"),
    }
    stats_df = (
        df.select(posexplode(array(*cells)).alias("position", "cell"))
        .groupBy("position", col("cell.value").alias("value"))
        .agg(count("*").alias("rows"), F.sum("cell.size").alias("size"))
        .groupBy("position")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    columns_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        posexplode(lit(table.columns)).alias("position", "column_name")
    )
    return columns_df.join(stats_df, "position", "left").select(
        lit(table.name).alias("table_name"),
        "column_name",
        *[coalesce_zero(name).alias(name) for name in agg_exprs],
    )
