"""DuckDB SQL equivalents of the `layouts` jobs."""

STORE_LEDGER_BY_MEMBER = """
WITH numbers AS (
    SELECT member_no FROM members UNION SELECT member_no FROM charges
    UNION SELECT member_no FROM payments UNION SELECT member_no FROM statements
)
SELECT n.member_no, m.member_no IS NOT NULL AS is_member, region_no,
       curr_balance::BIGINT AS curr_balance, charge_count, payment_count, statement_count,
       total_charges, total_payments, total_billed, last_payment_dt,
       coalesce(m.curr_balance <> total_charges - total_payments, false) AS balance_mismatch
FROM numbers n LEFT JOIN members m ON m.member_no = n.member_no,
LATERAL (SELECT count(*) AS charge_count, coalesce(sum(charge_amt), 0) AS total_charges
         FROM charges c WHERE c.member_no IS NOT DISTINCT FROM n.member_no),
LATERAL (SELECT count(*) AS payment_count, coalesce(sum(payment_amt), 0) AS total_payments,
                max(payment_dt) AS last_payment_dt
         FROM payments p WHERE p.member_no IS NOT DISTINCT FROM n.member_no),
LATERAL (SELECT count(*) AS statement_count, coalesce(sum(statement_amt), 0) AS total_billed
         FROM statements s WHERE s.member_no IS NOT DISTINCT FROM n.member_no)
"""

LOOK_UP_DISPUTED_CHARGES = """
SELECT dispute_no, d.charge_no, c.charge_no IS NOT NULL AS found, c.member_no, c.provider_no,
       c.statement_no, charge_amt, charge_dt, lastname, provider_name, due_dt
FROM charge_disputes d
LEFT JOIN charges c ON c.charge_no = d.charge_no
LEFT JOIN members m ON m.member_no = c.member_no
LEFT JOIN providers p ON p.provider_no = c.provider_no
LEFT JOIN statements s ON s.statement_no = c.statement_no
"""
