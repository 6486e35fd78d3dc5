"""Streaming upserts of CSV exports into regions, categories, corporations or providers.

A live ledger rejects charges from unknown providers, so dimensions must also stay in sync with
their source. An export may be a full snapshot or contain only changed rows. Each key takes the
values of its latest valid record, ordered by file path and line number, so name files by date.
That record's position is stored, so a late-arriving export never overwrites newer data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from chargebook.operators.conform import conforming, nonconforming, requiring_region
from chargebook.operators.probing import KeySet
from chargebook.schemas import (
    CATEGORIES,
    CORPORATIONS,
    PROVIDERS,
    REGIONS,
    SchemaError,
    Table,
)
from chargebook.sources.exports import RECORD_POSITION, check_headers, whole_records
from chargebook.sources.ledger import Draft, Ledger
from chargebook.sources.lines import number_lines, with_origin
from chargebook.sources.scratch import materialize, materialize_lookup
from chargebook.streaming.runner import landing_reader, start_publishing

_DIMENSIONS = {
    table.name: table for table in (REGIONS, CATEGORIES, CORPORATIONS, PROVIDERS)
}


def keep_dimension(
    spark: SparkSession,
    source_dir: str,
    ledger_dir: str,
    output_dir: str,
    table_name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert dimension rows from incoming `*.csv` files. Rows are never deleted.

    Multiline records are supported, and files must arrive atomically. Files without the expected
    header are listed in `refused_<table>_exports`. Their records, and any that violate the schema
    or reference an unknown region, go to `rejected_<table>_changes`. Only new or changed rows are
    written.
    """
    if table_name not in _DIMENSIONS:
        raise SchemaError(
            f"{table_name} is none of the dimensions {', '.join(_DIMENSIONS)}"
        )
    text = landing_reader(spark).text(
        str(source_dir), lineSep="\n", pathGlobFilter="*.csv"
    )
    return start_publishing(
        with_origin(text),
        partial(_merge_dimension_changes, _DIMENSIONS[table_name]),
        name=f"{table_name}_exports",
        ledger_dir=ledger_dir,
        output_dir=output_dir,
        interval=interval,
    )


def get_dimension_lineage(ledger: Ledger, table: Table) -> DataFrame:
    """Return dimension rows with their source `file_name` and `line_no` (null if not recorded)."""
    return ledger.table(table.name).join(
        ledger.table(_origins(table)), table.key, "left"
    )


def _merge_dimension_changes(table: Table, draft: Draft, text: DataFrame) -> None:
    lines_df = number_lines(text, whole_paths=True)
    headers_df = materialize_lookup(check_headers(lines_df, table))
    records_df = materialize(whole_records(lines_df, headers_df, table))
    if REGIONS.key in table.columns[1:]:
        records_df = requiring_region(records_df, draft.regions)

    latest_df = materialize(_get_latest_per_key(conforming(records_df), table))
    batch_keys = KeySet.of(latest_df, table.key)
    if _origins(table) in draft.table_names:
        latest_df = materialize(
            _filter_newer_records(
                latest_df, draft.look_up(_origins(table), batch_keys), table.key
            )
        )
    existing_df = draft.look_up(table.name, batch_keys)
    diff_df = latest_df.select(*table.columns).subtract(
        existing_df.select(*table.columns)
    )
    extra_cols_df = existing_df.drop(*table.columns[1:])
    changes_df = materialize(
        diff_df.join(extra_cols_df, table.key, "left").select(*existing_df.columns)
    )
    if not changes_df.isEmpty():
        draft.upsert(table.name, changes_df, [table.key])
    draft.upsert(
        _origins(table), latest_df.select(table.key, *RECORD_POSITION), [table.key]
    )
    draft.append(f"refused_{table.name}_exports", nonconforming(headers_df, table))
    draft.append(f"rejected_{table.name}_changes", nonconforming(records_df, table))


def _get_latest_per_key(records_df: DataFrame, table: Table) -> DataFrame:
    latest_record = F.max(struct(*RECORD_POSITION, *table.columns[1:])).alias("last")
    return records_df.groupBy(table.key).agg(latest_record).select(table.key, "last.*")


def _filter_newer_records(
    records_df: DataFrame, origins_df: DataFrame, key: str
) -> DataFrame:
    """Keep records positioned after the last applied record for their key, if there is one."""
    position = struct(*RECORD_POSITION)
    applied_position = col("applied")
    joined_df = records_df.join(
        origins_df.select(key, position.alias("applied")), key, "left"
    )
    return joined_df.where(
        applied_position.isNull() | (position > applied_position)
    ).drop("applied")


def _origins(table: Table) -> str:
    return f"{table.name}_origins"
