"""DuckDB SQL equivalents of the `imports` jobs."""

_VALUE_PATTERN = r"(?:'(?:[^'\\]|\\.|'')*'|[^'(),]*)"
_TUPLE_PATTERN = rf"\({_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*\)"

_TUPLES_CTE = rf"""
tuple_lists AS (
    SELECT file_name, line_no, split_part(line_text, '`', 2) AS table_name,
           regexp_extract_all(
               regexp_extract(line_text,
                              $$(?s)^INSERT INTO `[^`]+` VALUES ({_TUPLE_PATTERN}(?:,{_TUPLE_PATTERN})*)$$, 1),
               $$(?s){_TUPLE_PATTERN}$$) AS texts
    FROM raw_lines WHERE ends_with(file_name, '.sql')
), tuples AS (
    SELECT file_name, line_no, tuple_no::INT AS tuple_no, table_name, [
        CASE WHEN token = 'NULL' THEN NULL
             WHEN NOT starts_with(token, '''') THEN token
             ELSE coalesce(array_to_string([
                 CASE piece WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
                            WHEN '\b' THEN chr(8) WHEN '\0' THEN chr(0) WHEN '\Z' THEN chr(26)
                            ELSE piece[-1] END
                 FOR piece IN regexp_extract_all(token[2:-2], $$(?s)\\.|''|.$$)], ''), '') END
        FOR token IN regexp_extract_all(text[2:-2] || ',', $$(?s)({_VALUE_PATTERN}),$$, 1)] AS v
    FROM (SELECT * EXCLUDE (texts), unnest(texts) AS text, generate_subscripts(texts, 1) AS tuple_no
          FROM tuple_lists)
)"""

# Dump columns in positional order, mapped to a SQL type or, for strings, a kind and max width.
_ADDRESS_SCHEMA = {"street": "text 15", "city": "text 15", "state_prov": "code 2"}
_CONTACT_SCHEMA = {
    **_ADDRESS_SCHEMA,
    "country": "code 2",
    "mail_code": "code 10",
    "phone_no": "code 13",
}
_DUMP_SCHEMAS = {
    "region": {
        "region_no": "BIGINT",
        "region_name": "text 15",
        **_CONTACT_SCHEMA,
        "region_code": "code 2",
    },
    "category": {
        "category_no": "BIGINT",
        "category_desc": "text 31",
        "category_code": "code 2",
    },
    "status": {"status_code": "code 2", "status_desc": "text 31"},
    "corporation": {
        "corp_no": "BIGINT",
        "corp_name": "text 31",
        **_CONTACT_SCHEMA,
        "expr_dt": "TIMESTAMP",
        "region_no": "BIGINT",
        "corp_code": "code 2",
    },
    "provider": {
        "provider_no": "BIGINT",
        "provider_name": "text 15",
        **_ADDRESS_SCHEMA,
        "mail_code": "code 10",
        "country": "code 2",
        "phone_no": "code 13",
        "issue_dt": "TIMESTAMP",
        "expr_dt": "TIMESTAMP",
        "region_no": "BIGINT",
        "provider_code": "code 2",
    },
    "payment": {
        "payment_no": "BIGINT",
        "member_no": "BIGINT",
        "payment_amt": "DECIMAL(19,4)",
        "payment_dt": "TIMESTAMP",
        "payment_code": "code 2",
        "statement_no": "BIGINT",
    },
}
_EXPORT_SCHEMA = {
    **dict.fromkeys(["charge_no", "member_no", "provider_no", "category_no"], "BIGINT"),
    "charge_dt": "TIMESTAMP",
    "charge_amt": "DECIMAL(19,4)",
    "charge_code": "exact 2",
}
_TYPE_PATTERNS = {
    "BIGINT": r"-?\d{1,18}",
    "DECIMAL(19,4)": r"-?\d{1,15}(\.\d{1,4})?",
    "TIMESTAMP": r"([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d "
    r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def _build_cast_sql(value: str, column_type: str) -> str:
    if column_type in _TYPE_PATTERNS:
        matches_pattern = f"regexp_full_match({value}, '{_TYPE_PATTERNS[column_type]}')"
        return (
            f"CASE WHEN {matches_pattern} THEN TRY_CAST({value} AS {column_type}) END"
        )
    string_kind, width = column_type.split()
    trimmed = f"rtrim({value}, ' ')"
    checked_value = value if string_kind == "exact" else trimmed
    stored_value = trimmed if string_kind == "code" else f"left({value}, {width})"
    return f"CASE WHEN length({checked_value}) <= {width} THEN {stored_value} END"


def _build_validation_sql(
    source_sql: str, schema: dict[str, str], required: int
) -> str:
    """Build SQL to validate and cast list `v`, whose first `required` values must be non-null."""
    checks = [f"WHEN len(v) IS DISTINCT FROM {len(schema)} THEN ['count']"]
    columns = []
    for position, (name, column_type) in enumerate(schema.items(), start=1):
        value = f"v[{position}]"
        cast_sql = _build_cast_sql(value, column_type)
        error_type = "type" if column_type in _TYPE_PATTERNS else "width"
        if position <= required:
            checks.append(f"WHEN {value} IS NULL THEN ['null', '{name}']")
        checks.append(
            f"WHEN {value} IS NOT NULL AND {cast_sql} IS NULL THEN ['{error_type}', '{name}']"
        )
        columns.append(f"CASE WHEN fault IS NULL THEN {cast_sql} END AS {name}")
    return f"""
    SELECT * EXCLUDE (v, fault), coalesce(fault[1], 'none') AS problem, fault[2] AS problem_column,
           {", ".join(columns)}
    FROM (SELECT *, CASE {" ".join(checks)} END AS fault FROM ({source_sql}))"""


def _build_dump_validation_sql(table_name: str, required: int) -> str:
    source_sql = (
        f"SELECT * EXCLUDE (table_name) FROM tuples WHERE table_name = '{table_name}'"
    )
    return _build_validation_sql(source_sql, _DUMP_SCHEMAS[table_name], required)


PARSE_DUMP_TUPLES = f"""
WITH {_TUPLES_CTE}
SELECT * EXCLUDE (v), len(v)::INT AS field_count, v AS field_values FROM tuples"""

CONFORM_PROVIDER_DUMP = (
    f"WITH {_TUPLES_CTE} {_build_dump_validation_sql('provider', required=12)}"
)

RESTORE_TABLES_FROM_DUMPS = f"WITH {_TUPLES_CTE}" + "\nUNION ALL".join(f"""
SELECT '{name}' AS table_name, count(*) AS tuple_count, count(*) - count({key}) AS invalid_count,
       count({key}) - count(DISTINCT {key}) AS duplicate_count,
       count(DISTINCT {key}) AS loaded_count
FROM ({_build_dump_validation_sql(name, required=1 if name == "payment" else len(_DUMP_SCHEMAS[name]))})
HAVING count(*) > 0""" for name, (key, *_) in _DUMP_SCHEMAS.items())

UPSERT_PROVIDERS_FROM_DUMP = f"""
WITH {_TUPLES_CTE},
incoming AS (
    SELECT {", ".join(_DUMP_SCHEMAS["provider"])}
    FROM ({_build_dump_validation_sql("provider", required=12)}) SEMI JOIN regions USING (region_no)
    QUALIFY row_number() OVER (
        PARTITION BY provider_no ORDER BY file_name DESC, line_no DESC, tuple_no DESC) = 1
)
SELECT *, 'kept' AS change_type FROM providers ANTI JOIN incoming USING (provider_no)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN providers USING (provider_no)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM providers)
UNION ALL SELECT *, 'updated'
          FROM (FROM incoming EXCEPT FROM providers) SEMI JOIN providers USING (provider_no)"""

APPEND_GUARDED_PAYMENTS = f"""
WITH {_TUPLES_CTE}
SELECT file_name, line_no, tuple_no, coalesce(fault, CASE
           WHEN payment_no IN (SELECT payment_no FROM payments) OR row_number() OVER (
               PARTITION BY payment_no, fault ORDER BY file_name, line_no, tuple_no) > 1
           THEN 'Duplicate key' ELSE 'accepted' END) AS outcome,
       payment_no, member_no, payment_amt
FROM (
    SELECT *, CASE WHEN problem <> 'none' THEN 'Invalid value'
                   WHEN (member_no IN (SELECT member_no FROM members)) IS NOT TRUE
                       THEN 'Cannot insert payment: member does not exist !'
                   WHEN payment_no IS NULL THEN 'Missing key' END AS fault
    FROM ({_build_dump_validation_sql("payment", required=0)})
)"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^";]*)'
_SPLIT_RECORDS = rf"""
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(;{_CSV_FIELD_PATTERN})*') THEN [
               CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                    WHEN field NOT IN ('', '\N') THEN field END
               FOR field IN regexp_extract_all(line_text || ';', '({_CSV_FIELD_PATTERN});', 1)] END AS v
    FROM raw_lines WHERE ends_with(file_name, '.csv') AND line_no <> 1 AND length(line_text) > 0"""

LOAD_CHARGE_CSV = f"""
SELECT file_name, line_no, problem = 'none' AS is_valid, {", ".join(_EXPORT_SCHEMA)}
FROM ({_build_validation_sql(_SPLIT_RECORDS, _EXPORT_SCHEMA, required=1)})"""

APPEND_CSV_CHARGES = f"""
SELECT charge_no, member_no, provider_no, category_no, charge_amt, charge_dt,
       rtrim(charge_code, ' ') AS charge_code, NULL::BIGINT AS statement_no
FROM ({LOAD_CHARGE_CSV}) ANTI JOIN charges USING (charge_no) WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY charge_no ORDER BY file_name, line_no) = 1"""
