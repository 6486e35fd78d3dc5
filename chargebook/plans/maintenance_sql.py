"""DuckDB SQL equivalents of the `maintenance` jobs."""

from chargebook.reports.overview_sql import MEMBER_TOTALS

PREPARE_OPERATIONAL_LEDGER = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
       count(*) AS rows_after,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE {table})
        WHERE column_name <> 'photograph') AS column_names,
       max({key}) AS max_key, {total_sql}::DECIMAL(29, 4) AS total_amt
FROM {table} WHERE {predicate}"""
    for table, key, total_sql, predicate in [
        ("regions", "region_no", "NULL", "true"),
        ("categories", "category_no", "NULL", "true"),
        ("corporations", "corp_no", "NULL", "true"),
        ("providers", "provider_no", "NULL", "true"),
        ("members", "member_no", "coalesce(sum(curr_balance), 0)", "true"),
        ("charges", "charge_no", "coalesce(sum(charge_amt), 0)", "charge_no <= 100000"),
        ("payments", "payment_no", "coalesce(sum(payment_amt), 0)", "true"),
        ("statements", "statement_no", "coalesce(sum(statement_amt), 0)", "true"),
    ]
)

REPAIR_BALANCES = f"""
WITH {MEMBER_TOTALS}
SELECT member_no, curr_balance::BIGINT AS old_balance, round(charged - paid)::BIGINT AS new_balance,
       new_balance - old_balance AS adjustment
FROM member_totals WHERE old_balance IS DISTINCT FROM new_balance"""

_REGION_ROWS_CTE = """
region_rows (table_name, row_key, row_name, region_no) AS (
    SELECT 'regions', region_no, region_name, region_no FROM regions
    UNION ALL SELECT 'corporations', corp_no, corp_name, region_no FROM corporations
    UNION ALL SELECT 'providers', provider_no, provider_name, region_no FROM providers
)"""

CASCADE_DELETE_REGIONS = f"""
WITH {_REGION_ROWS_CTE}
SELECT * FROM region_rows
WHERE region_no NOT IN (SELECT region_no FROM regions WHERE region_no IN (3, 4))"""

CASCADE_RENUMBER_REGIONS = f"""
WITH {_REGION_ROWS_CTE},
moves AS (
    SELECT region_no,
           CASE region_no WHEN 1 THEN 2 WHEN 2 THEN 1 WHEN 4 THEN 40 ELSE region_no END AS new_no
    FROM regions QUALIFY count(DISTINCT new_no) OVER () = count(*) OVER ()
)
SELECT table_name, row_key, region_no AS old_region_no, coalesce(new_no, region_no) AS new_region_no
FROM region_rows LEFT JOIN moves USING (region_no)"""
