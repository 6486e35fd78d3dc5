"""DuckDB SQL that reproduces the results of `backups`."""

from chargebook.schemas import DUMP_TABLES, LEDGER_TABLES, Field


def _sql_literal(field: Field) -> str:
    expr = f"{field.name}::VARCHAR"
    if field.width:
        expr = rf"""regexp_replace({expr}, '([\\''"])', '\\\1', 'g')"""
        for code_point, escape_char in [(10, "n"), (13, "r"), (0, "0"), (26, "Z")]:
            expr = rf"replace({expr}, chr({code_point}), '\{escape_char}')"
    is_quoted = field.width or field.name.endswith("_dt")
    return (
        f"coalesce('''' || {expr} || '''', 'NULL')"
        if is_quoted
        else f"coalesce({expr}, 'NULL')"
    )


EXPORT_LEDGER_DUMPS = "\nUNION ALL".join(f"""
SELECT '{name}' AS table_name, {table.key} AS row_key,
       '(' || concat_ws(',', {", ".join(map(_sql_literal, table.fields))}) || ')' AS tuple_text
FROM {table.name}""" for name, table in DUMP_TABLES.items() if table in LEDGER_TABLES)
