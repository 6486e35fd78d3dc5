"""DuckDB SQL equivalents of the `statements` jobs."""

from chargebook.plans.posting_sql import build_posted_ledger_ctes

_MAX_STATEMENT_NO_SQL = "(SELECT coalesce(max(statement_no), 0) FROM statements)"


def _build_issued_statements_cte(charges_table: str) -> str:
    return f"""
issued AS (
    SELECT {_MAX_STATEMENT_NO_SQL} + row_number() OVER (ORDER BY member_no) AS new_no, *
    FROM (
        SELECT member_no, round(sum(charge_amt), 2) AS statement_amt, count(*) AS charge_count
        FROM {charges_table} SEMI JOIN members USING (member_no)
        WHERE statement_no IS NULL GROUP BY member_no
    ) WHERE statement_amt > 0 AND statement_amt < 100000000
)"""


GENERATE_STATEMENTS = f"""
WITH {_build_issued_statements_cte("charges")}
SELECT new_no AS statement_no, member_no, TIMESTAMP '2024-11-30' AS statement_dt,
       TIMESTAMP '2024-12-30' AS due_dt, statement_amt, 'MTH' AS statement_code, charge_count
FROM issued"""

LINK_CHARGES = f"""
WITH {_build_issued_statements_cte("charges")}
SELECT charge_no, member_no, charge_amt, coalesce(c.statement_no, new_no) AS statement_no,
       c.statement_no IS NULL AND new_no IS NOT NULL AS newly_linked
FROM charges c LEFT JOIN issued USING (member_no)"""

CATCH_UP_BILLING = f"""
WITH RECURSIVE months AS (
    SELECT member_no, last_day(charge_dt) AS day, coalesce(sum(charge_amt), 0) AS amount,
           count(*) AS charges, row_number() OVER (PARTITION BY member_no ORDER BY day) AS step
    FROM charges SEMI JOIN members USING (member_no)
    WHERE statement_no IS NULL AND charge_dt IS NOT NULL GROUP BY member_no, day
), walk (member_no, step, day, owed, charge_count, is_billed) AS (
    SELECT member_no, 0::BIGINT, NULL::DATE, 0::DECIMAL(38, 4), 0::BIGINT, false FROM members
    UNION ALL
    SELECT m.member_no, m.step, m.day, m.amount + if(w.is_billed, 0, w.owed) AS now_owed,
           m.charges + if(w.is_billed, 0, w.charge_count),
           round(now_owed, 2) > 0 AND round(now_owed, 2) < 100000000
    FROM walk w JOIN months m ON m.member_no = w.member_no AND m.step = w.step + 1
)
SELECT {_MAX_STATEMENT_NO_SQL} + row_number() OVER (ORDER BY day, member_no) AS statement_no, member_no,
       day::TIMESTAMP AS statement_dt, (day + 30)::TIMESTAMP AS due_dt,
       round(owed, 2) AS statement_amt, charge_count
FROM walk WHERE is_billed"""

MONTH_END_CLOSE = f"""
WITH {build_posted_ledger_ctes()}, {_build_issued_statements_cte("all_charges")},
balances AS (
    SELECT member_no, curr_balance,
           (SELECT coalesce(sum(charge_amt), 0) FROM all_charges WHERE member_no = m.member_no)
           - (SELECT coalesce(sum(payment_amt), 0) FROM all_payments WHERE member_no = m.member_no)
               AS ledger_balance
    FROM posted_members m
)
SELECT balances.*, (curr_balance <> ledger_balance) IS TRUE AS balance_mismatch,
       new_no AS statement_no, statement_amt,
       CASE WHEN new_no IS NOT NULL THEN TIMESTAMP '2025-01-30' END AS due_dt
FROM balances LEFT JOIN issued USING (member_no)"""
