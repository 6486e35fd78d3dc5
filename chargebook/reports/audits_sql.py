"""DuckDB SQL equivalents of the `audits` reports."""

from chargebook.reports.overview_sql import MEMBER_TOTALS
from chargebook.schemas import LEDGER_TABLES

CONSISTENCY_REPORT = f"""
WITH {MEMBER_TOTALS},
counts (step, kind, n) AS (
    SELECT 1, NULL, count(*) FROM member_totals WHERE curr_balance <> charged - paid
    UNION ALL SELECT 2, 'charge', count(*) FROM charges ANTI JOIN members USING (member_no)
    UNION ALL SELECT 3, 'payment', count(*) FROM payments ANTI JOIN members USING (member_no)
    UNION ALL SELECT 4, 'statement', count(*) FROM statements ANTI JOIN members USING (member_no)
)
SELECT step, n::BIGINT AS n, CASE
    WHEN step = 1 AND n > 0 THEN 'Balance inconsistency found for ' || n || ' members.'
    WHEN step = 1 THEN 'No balance inconsistencies found.'
    WHEN step < 5 AND n > 0 THEN 'Orphaned records found in ' || kind || ' table: ' || n
    WHEN step < 5 THEN 'No orphaned records found in ' || kind || ' table.'
    WHEN n > 0 THEN 'Data consistency check completed with ' || n || ' inconsistencies found.'
    ELSE 'Data consistency check completed successfully. No inconsistencies found.'
END AS message
FROM (FROM counts UNION ALL SELECT 5, NULL, sum(n) FROM counts)"""

BALANCE_MISMATCHES = f"""
WITH {MEMBER_TOTALS}
SELECT member_no, curr_balance, charged AS total_charges, paid AS total_payments,
       charged - paid AS expected_balance, curr_balance - (charged - paid) AS difference
FROM member_totals WHERE curr_balance <> charged - paid"""

ORPHAN_CHARGES = "SELECT * FROM charges ANTI JOIN members USING (member_no)"

ORPHAN_PAYMENTS = "SELECT * FROM payments ANTI JOIN members USING (member_no)"

ORPHAN_STATEMENTS = "SELECT * FROM statements ANTI JOIN members USING (member_no)"

CHECK_FOREIGN_KEYS = "\nUNION ALL".join(
    f"""
SELECT '{child}' AS child_table, {key} AS child_key, '{column}' AS column_name,
       {column} AS missing_value
FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})"""
    for child, key, column, parent in [
        ("corporations", "corp_no", "region_no", "regions"),
        ("providers", "provider_no", "region_no", "regions"),
        ("members", "member_no", "region_no", "regions"),
        ("members", "member_no", "corp_no", "corporations"),
        ("charges", "charge_no", "member_no", "members"),
        ("charges", "charge_no", "provider_no", "providers"),
        ("charges", "charge_no", "category_no", "categories"),
        ("charges", "charge_no", "statement_no", "statements"),
        ("payments", "payment_no", "member_no", "members"),
        ("payments", "payment_no", "statement_no", "statements"),
        ("statements", "statement_no", "member_no", "members"),
    ]
)

CHECK_PRIMARY_KEYS = """
WITH pooled (table_name, key_value, is_stored) AS (
    SELECT 'members', member_no, true FROM members
    UNION ALL SELECT 'charges', charge_no, true FROM charges
    UNION ALL SELECT 'payments', payment_no, true FROM payments
    UNION ALL SELECT 'members', member_no, false FROM (SELECT DISTINCT * FROM member_calls)
    UNION ALL SELECT kind || 's', entry_no, false FROM (SELECT DISTINCT * FROM posting_calls)
              WHERE kind IN ('charge', 'payment')
)
SELECT table_name, key_value, count(*) FILTER (is_stored) AS ledger_rows,
       count(*) FILTER (NOT is_stored) AS call_rows, count(*) AS row_count
FROM pooled GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1"""

CHECK_STORED_KEYS = "\nUNION ALL".join(
    f"""
SELECT '{table.name}' AS table_name, count(*) AS row_count, count(*) - count(k) AS null_key_rows,
       count(DISTINCT k) FILTER (copy_no = 2) AS repeated_keys
FROM (SELECT {table.key} AS k, row_number() OVER (PARTITION BY k) AS copy_no FROM {table.name})"""
    for table in LEDGER_TABLES
)

CHECK_COLUMN_CONSTRAINTS = "\nUNION ALL".join(f"""
SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
       count(*) - count({field.name}) AS null_count,
       if({field.required}, null_count, 0) + count(*) FILTER (
           length(rtrim({field.name}::VARCHAR, ' ')) > {field.width or "NULL"}) AS violation_count
FROM {table.name}""" for table in LEDGER_TABLES for field in table.fields)

MISAPPLIED_PAYMENTS = """
SELECT payment_no, p.member_no, payment_amt, statement_no, s.member_no AS billed_member_no,
       (p.member_no <> s.member_no) IS TRUE AS other_member,
       (payment_dt < statement_dt) IS TRUE AS before_statement
FROM payments p JOIN statements s USING (statement_no) WHERE other_member OR before_statement"""

CHARGES_OUTSIDE_VALIDITY = """
SELECT charge_no, member_no, provider_no, charge_dt, charge_amt,
       (charge_dt < m.issue_dt) IS TRUE AS before_card,
       (charge_dt > m.expr_dt) IS TRUE AS after_card,
       (charge_dt < p.issue_dt) IS TRUE AS before_provider,
       (charge_dt > p.expr_dt) IS TRUE AS after_provider
FROM charges LEFT JOIN members m USING (member_no) LEFT JOIN providers p USING (provider_no)
WHERE before_card OR after_card OR before_provider OR after_provider"""

REPEATED_CHARGES = """
WITH gaps AS (
    SELECT *, lag(charge_no) OVER alike AS previous_charge_no,
           epoch_us(charge_dt) - lag(epoch_us(charge_dt)) OVER alike AS gap
    FROM charges
    WHERE member_no IS NOT NULL AND provider_no IS NOT NULL AND charge_dt IS NOT NULL
      AND charge_amt > 0
    WINDOW alike AS (PARTITION BY member_no, provider_no, charge_amt ORDER BY charge_dt, charge_no)
), chains AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 600000000) OVER (
        PARTITION BY member_no, provider_no, charge_amt ORDER BY charge_dt, charge_no) AS chain_no
    FROM gaps
)
SELECT charge_no, member_no, provider_no, charge_amt, previous_charge_no,
       gap // 1000000 AS gap_seconds,
       first(charge_no) OVER (PARTITION BY member_no, provider_no, charge_amt, chain_no
                              ORDER BY charge_dt, charge_no) AS first_charge_no
FROM chains QUALIFY gap <= 600000000"""

STATEMENT_RECONCILIATION = """
SELECT s.statement_no, s.member_no, statement_amt, count(charge_no) AS linked_count,
       round(coalesce(sum(charge_amt), 0), 2) AS linked_amt,
       statement_amt - linked_amt AS difference,
       count(charge_no) FILTER (c.member_no IS DISTINCT FROM s.member_no) AS other_member_count
FROM statements s LEFT JOIN charges c USING (statement_no)
GROUP BY s.statement_no, s.member_no, statement_amt
HAVING statement_amt IS DISTINCT FROM linked_amt OR other_member_count > 0"""
