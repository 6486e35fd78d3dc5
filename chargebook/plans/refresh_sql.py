"""DuckDB SQL equivalents of the `refresh` jobs, always computed as a full rebuild."""

from chargebook.plans.posting_sql import build_posted_ledger_ctes
from chargebook.reports import overview_sql

REFRESH_DENORMALIZED = f"""
SELECT member_no, operation_type, region_name, corp_name, count(*) AS row_count,
       coalesce(sum(charge_amt), 0) AS charge_sum, coalesce(sum(payment_amt), 0) AS payment_sum,
       coalesce(sum(statement_amt), 0) AS statement_sum
FROM ({overview_sql.DENORMALIZED_PAYMENT_INFO}) GROUP BY ALL"""

REFRESH_DENORMALIZED_INCREMENTAL = f"""
WITH {build_posted_ledger_ctes()},
earlier AS (
    SELECT member_no, count(*) AS rows_before FROM ({overview_sql.DENORMALIZED_PAYMENT_INFO})
    WHERE member_no IN (SELECT member_no FROM accepted) GROUP BY member_no
)
SELECT member_no, rows_before, count(*) AS rows_after, curr_balance, operation_type,
       coalesce(sum(charge_amt), 0) AS charge_sum, coalesce(sum(payment_amt), 0) AS payment_sum
FROM ({overview_sql.build_wide_table_sql("posted_members", "all_charges", "all_payments")})
JOIN earlier USING (member_no) GROUP BY ALL"""

REGISTER_VIEWS = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS view_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
       coalesce(sum({amount_column}), 0) AS total_amt
FROM ({getattr(overview_sql, name.upper())})"""
    for name, key, amount_column in [
        ("denormalized_payment_info", "member_no", "charge_amt"),
        ("member_balance", "member_no", "current_month_charge_amt"),
        ("category_analysis", "category_no", "total_charges"),
        ("region_summary", "region_no", "total_charges"),
    ]
)

VIEWS_FOLLOW_LEDGER = f"""
WITH {build_posted_ledger_ctes()},
installed AS ({REGISTER_VIEWS}),
refreshed AS (
    WITH members AS (FROM posted_members), charges AS (FROM all_charges),
         payments AS (FROM all_payments)
    {REGISTER_VIEWS}
)
SELECT 'installed' AS stage, * FROM installed
UNION ALL SELECT 'posted', * FROM installed
WHERE view_name IN ('denormalized_payment_info', 'member_balance')
UNION ALL SELECT 'posted', * FROM refreshed
WHERE view_name IN ('category_analysis', 'region_summary')
UNION ALL SELECT 'refreshed', * FROM refreshed"""
