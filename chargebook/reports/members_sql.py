"""DuckDB SQL equivalents of the `members` reports."""

from chargebook.reports.overview_sql import MEMBER_TOTALS

MEMBER_ENTRIES_CTE = """
entries AS (
    SELECT *, date_trunc('month', entry_dt)::DATE AS month
    FROM (
        SELECT 'charge' AS entry_type, charge_no AS entry_no, member_no, charge_dt AS entry_dt,
               charge_amt, NULL AS payment_amt
        FROM charges
        UNION ALL
        SELECT 'payment', payment_no, member_no, payment_dt, NULL, payment_amt FROM payments
    ) JOIN (SELECT member_no, region_no FROM members) USING (member_no)
    WHERE entry_dt IS NOT NULL
)"""

MEMBER_FINANCIAL_SUMMARY = f"""
WITH {MEMBER_TOTALS}
SELECT member_no, charged AS total_charges, paid AS total_payments,
       charged - paid AS outstanding_balance,
       (SELECT max(payment_dt) FROM payments WHERE member_no = t.member_no) AS last_payment_dt
FROM member_totals t"""

TOP_OUTSTANDING_MEMBERS = f"""
WITH {MEMBER_TOTALS}
SELECT row_number() OVER (ORDER BY charged - paid DESC, member_no)::INT AS place,
       member_no, lastname, firstname, charged - paid AS outstanding_balance
FROM member_totals QUALIFY place <= 100"""

MEMBER_BALANCE_TREND = f"""
WITH {MEMBER_ENTRIES_CTE},
months AS (
    SELECT member_no, month, coalesce(sum(charge_amt), 0) AS total_charges,
           coalesce(sum(payment_amt), 0) AS total_payments
    FROM entries GROUP BY ALL
)
SELECT *, sum(total_charges - total_payments) OVER (PARTITION BY member_no ORDER BY month)
          AS running_balance
FROM months"""

MEMBER_RUNNING_LEDGER = f"""
WITH {MEMBER_ENTRIES_CTE}
SELECT entry_type, entry_no, member_no, entry_dt,
       if(entry_type = 'charge', charge_amt, -payment_amt) AS signed_amt,
       row_number() OVER history AS entry_index,
       sum(coalesce(signed_amt, 0)) OVER history AS running_balance
FROM entries
WINDOW history AS (PARTITION BY member_no ORDER BY entry_dt, entry_type, entry_no)"""

MEMBER_LIFETIME_VALUE = f"""
WITH {MEMBER_TOTALS}, {MEMBER_ENTRIES_CTE}
SELECT member_no, charged AS total_charges, paid AS total_payments,
       (SELECT count(DISTINCT month) FROM entries WHERE member_no = t.member_no) AS active_months,
       CASE WHEN charged > 0 THEN paid / charged END AS repaid_share,
       row_number() OVER (ORDER BY charged DESC, paid DESC, member_no) AS value_rank,
       (1 + 10 * (value_rank - 1) // count(*) OVER ())::INT AS value_decile
FROM member_totals t"""

MEMBER_COHORT_VALUE = """
WITH cohorts AS (
    SELECT member_no, date_trunc('month', issue_dt)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM members
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, charge_dt)::INT AS month_offset,
           cohort_size, count(DISTINCT member_no) AS active_members,
           coalesce(sum(charge_amt), 0) AS total_charges
    FROM cohorts JOIN charges USING (member_no) WHERE charge_dt >= cohort_month GROUP BY ALL
)
SELECT *, sum(total_charges) OVER (PARTITION BY cohort_month ORDER BY month_offset)
          AS cumulative_charges,
       cumulative_charges / cohort_size AS value_per_member
FROM activity"""

RECENT_PAYMENT_ACTIVITY = """
WITH aged AS (
    SELECT *, DATE '2024-11-15' - payment_dt::DATE AS age,
           row_number() OVER (PARTITION BY member_no ORDER BY payment_dt DESC, payment_no DESC) = 1
               AS is_latest
    FROM payments WHERE payment_dt < DATE '2024-11-16'
)
SELECT member_no,
       max(payment_no) FILTER (is_latest) AS last_payment_no,
       max(payment_dt) FILTER (is_latest) AS last_payment_dt,
       max(payment_amt) FILTER (is_latest) AS last_payment_amt,
       min(age)::INT AS days_since_payment,
       count(*) FILTER (age < 90) AS recent_count,
       coalesce(sum(payment_amt) FILTER (age < 90), 0) AS recent_amt,
       count(*) FILTER (age BETWEEN 90 AND 179) AS earlier_count,
       coalesce(sum(payment_amt) FILTER (age BETWEEN 90 AND 179), 0) AS earlier_amt
FROM members LEFT JOIN aged USING (member_no) GROUP BY member_no"""
