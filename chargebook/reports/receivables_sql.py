"""DuckDB SQL equivalents of the `receivables` reports."""

MONTHLY_STATEMENTS_SUMMARY = """
SELECT date_trunc('month', statement_dt)::DATE AS month, count(*) AS statement_count,
       count(DISTINCT member_no) AS members_billed, coalesce(sum(statement_amt), 0) AS total_amt,
       avg(statement_amt) AS avg_amt
FROM statements GROUP BY ALL"""

MONTHLY_FINANCIAL_PERFORMANCE = """
WITH flows (moment, charged, billed, paid) AS (
    SELECT charge_dt, coalesce(charge_amt, 0), 0, 0 FROM charges
    UNION ALL SELECT statement_dt, 0, coalesce(statement_amt, 0), 0 FROM statements
    UNION ALL SELECT payment_dt, 0, 0, coalesce(payment_amt, 0) FROM payments
), months AS (
    SELECT date_trunc('month', moment)::DATE AS month, sum(charged) AS total_charges,
           sum(billed) AS total_billed, sum(paid) AS total_payments
    FROM flows WHERE moment IS NOT NULL GROUP BY ALL
)
SELECT this.*, sum(past.total_charges - past.total_billed) AS closing_unbilled,
       sum(past.total_charges - past.total_payments) AS closing_balance
FROM months this JOIN months past ON past.month <= this.month GROUP BY ALL"""

UNBILLED_CHARGE_SUMMARY = """
SELECT CASE WHEN (member_no IN (SELECT member_no FROM members)) IS NOT TRUE THEN 'unknown_member'
            WHEN owed >= 100000000 THEN 'too_large' WHEN owed > 0 THEN 'billable'
            ELSE 'nothing_owed' END AS status,
       count(DISTINCT member_no) AS member_count, count(*) AS charge_count,
       coalesce(sum(charge_amt), 0) AS unbilled_amt
FROM (SELECT *, round(sum(charge_amt) OVER (PARTITION BY member_no), 2) AS owed
      FROM charges WHERE statement_no IS NULL)
GROUP BY status"""

STATEMENT_SETTLEMENT = """
SELECT statement_no, s.member_no, statement_amt, count(payment_no) AS payment_count,
       coalesce(sum(payment_amt), 0) AS paid_amt,
       coalesce(sum(payment_amt) FILTER (payment_dt::DATE <= due_dt::DATE), 0) AS paid_by_due,
       max(payment_dt) AS last_payment_dt,
       CASE WHEN statement_amt IS NULL OR statement_amt <= 0 THEN 'nothing_due'
            WHEN paid_amt <= 0 THEN 'unpaid'
            WHEN paid_amt < statement_amt THEN 'partial'
            WHEN due_dt IS NULL OR paid_by_due >= statement_amt THEN 'on_time'
            ELSE 'late' END AS settlement
FROM statements s LEFT JOIN payments USING (statement_no)
GROUP BY statement_no, s.member_no, statement_amt, due_dt"""

RECEIVABLES_AGING = """
WITH unpaid AS (
    SELECT member_no, region_no, DATE '2024-11-15' - due_dt::DATE AS overdue,
           statement_amt - (SELECT coalesce(sum(payment_amt), 0) FROM payments
                            WHERE statement_no = s.statement_no
                              AND payment_dt::DATE <= DATE '2024-11-15') AS amount
    FROM statements s JOIN members USING (member_no)
    WHERE statement_dt::DATE <= DATE '2024-11-15'
)
SELECT region_no,
       CASE WHEN overdue > 90 THEN 'over_90' WHEN overdue > 60 THEN '61_90'
            WHEN overdue > 30 THEN '31_60' WHEN overdue > 0 THEN '1_30'
            ELSE 'not_due' END AS bucket,
       count(*) AS statement_count, count(DISTINCT member_no) AS member_count,
       sum(amount) AS open_amt
FROM unpaid WHERE amount > 0 GROUP BY ALL"""

ALLOCATE_PAYMENTS = """
WITH billed AS (
    SELECT *, sum(statement_amt) OVER (PARTITION BY member_no ORDER BY statement_dt, statement_no)
              AS billed_so_far
    FROM statements SEMI JOIN members USING (member_no)
    WHERE statement_dt IS NOT NULL AND statement_amt > 0
), paid AS (
    SELECT *, sum(payment_amt) OVER (PARTITION BY member_no ORDER BY payment_dt, payment_no)
              AS paid_so_far
    FROM payments WHERE payment_dt IS NOT NULL AND payment_amt > 0
)
SELECT payment_no, billed.statement_no, member_no,
       least(billed_so_far, paid_so_far)
           - greatest(billed_so_far - statement_amt, paid_so_far - payment_amt) AS allocated_amt,
       greatest(billed_so_far - paid_so_far, 0) AS remaining_amt
FROM billed JOIN paid USING (member_no) WHERE allocated_amt > 0"""
