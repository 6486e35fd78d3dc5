"""DuckDB SQL equivalents of the `posting` jobs, applying postings to each balance sequentially."""

from chargebook.plans.membership_sql import (
    VALIDATED_ENROLMENTS_CTE,
    VALID_CONTACT_CALLS_CTE,
)

_MEMBER_EXISTS_SQL = "SELECT 1 FROM members WHERE member_no = posted.member_no"


def build_posted_ledger_ctes(
    kinds: str = "'charge', 'payment'", member_exists: str = _MEMBER_EXISTS_SQL
) -> str:
    """Build the CTEs for the validated calls and the resulting ledger."""
    return f"""
postings AS (
    SELECT *, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY kind, entry_no, fault ORDER BY seq) > 1
          OR kind = 'charge' AND entry_no IN (SELECT charge_no FROM charges)
          OR kind = 'payment' AND entry_no IN (SELECT payment_no FROM payments)
        THEN 'Duplicate key' ELSE 'accepted' END) AS outcome
    FROM (
        SELECT DISTINCT *, if(kind = 'charge', round(amount::DECIMAL(24, 4), 2), amount) AS amt,
            CASE WHEN length(rtrim(entry_code, ' ')) > 2
                   OR kind = 'charge' AND abs(amt) >= 100000000 THEN 'Invalid value'
                 WHEN kind = 'charge'
                  AND (provider_no IN (SELECT provider_no FROM providers)) IS NOT TRUE
                     THEN 'Provider does not exist'
                 WHEN kind = 'charge'
                  AND (category_no IN (SELECT category_no FROM categories)) IS NOT TRUE
                     THEN 'Category does not exist'
                 WHEN kind = 'payment' AND NOT EXISTS ({member_exists})
                     THEN 'Cannot insert payment: member does not exist !'
                 WHEN entry_no IS NULL THEN 'Missing key' END AS fault
        FROM posting_calls posted WHERE kind IN ({kinds})
    )
), accepted AS (
    FROM postings WHERE outcome = 'accepted'
), new_charges AS (
    SELECT entry_no AS charge_no, member_no, provider_no, category_no, amt AS charge_amt,
           entry_dt AS charge_dt, rtrim(entry_code, ' ') AS charge_code, statement_no, seq
    FROM accepted WHERE kind = 'charge'
), all_charges AS (
    FROM charges UNION ALL SELECT * EXCLUDE (seq) FROM new_charges
), all_payments AS (
    FROM payments UNION ALL
    SELECT entry_no, member_no, amt, entry_dt, rtrim(entry_code, ' '), statement_no
    FROM accepted WHERE kind = 'payment'
), deltas AS (
    SELECT member_no, list((if(kind = 'charge', amt, -amt) * 10000)::HUGEINT ORDER BY seq) AS units
    FROM accepted GROUP BY member_no
), posted_members AS (
    SELECT m.* REPLACE (list_reduce(
        list_prepend(curr_balance::HUGEINT, units),
        lambda balance, unit:
            sign(balance * 10000 + unit) * ((abs(balance * 10000 + unit) + 5000) // 10000)
    )::BIGINT AS curr_balance)
    FROM members m LEFT JOIN deltas USING (member_no)
)"""


def _build_posting_sql(kind: str) -> str:
    return f"""
WITH {build_posted_ledger_ctes(repr(kind))}
SELECT seq, entry_no AS {kind}_no, member_no, outcome,
       CASE WHEN outcome = 'accepted' THEN amt END AS {kind}_amt, curr_balance AS closing_balance
FROM postings LEFT JOIN posted_members USING (member_no)"""


POST_CHARGES = _build_posting_sql("charge")

POST_PAYMENTS = _build_posting_sql("payment")

APPLY_BALANCES = f"""
WITH {build_posted_ledger_ctes()}
SELECT member_no, m.curr_balance::BIGINT AS opening_balance, count(seq) AS posting_count,
       p.curr_balance,
       CASE WHEN count(seq) = count(amt)
            THEN m.curr_balance + coalesce(sum(if(kind = 'charge', amt, -amt)), 0)
       END AS exact_balance,
       p.curr_balance - exact_balance AS drift
FROM members m JOIN posted_members p USING (member_no) LEFT JOIN accepted USING (member_no)
GROUP BY member_no, m.curr_balance, p.curr_balance"""

POST_WITH_EXACT_BALANCES = (
    f"SELECT member_no, curr_balance, exact_balance FROM ({APPLY_BALANCES})"
)

MEMBER_EXISTS_AS_OF_CALL_SQL = f"""{_MEMBER_EXISTS_SQL}
    UNION ALL SELECT 1 FROM enrolments
    WHERE outcome = 'accepted' AND member_no = posted.member_no AND seq <= posted.seq"""

REPLAY_LEDGER_CALLS = f"""
WITH {VALIDATED_ENROLMENTS_CTE}, {VALID_CONTACT_CALLS_CTE}, {build_posted_ledger_ctes(member_exists=MEMBER_EXISTS_AS_OF_CALL_SQL)},
everyone AS (
    SELECT member_no, NULL::BIGINT AS since, street, phone_no, curr_balance FROM posted_members
    UNION ALL
    SELECT member_no, seq, street, phone_no, NULL FROM enrolments WHERE outcome = 'accepted'
)
SELECT e.member_no, since IS NOT NULL AS is_new,
       if(c.seq IS NULL, e.street, c.street) AS street,
       if(c.seq IS NULL, e.phone_no, c.phone_no) AS phone_no, curr_balance,
       (SELECT count(*) FROM all_charges WHERE member_no = e.member_no) AS charge_count,
       (SELECT coalesce(sum(charge_amt), 0) FROM all_charges WHERE member_no = e.member_no)
           AS total_charges,
       (SELECT count(*) FROM all_payments WHERE member_no = e.member_no) AS payment_count,
       (SELECT coalesce(sum(payment_amt), 0) FROM all_payments WHERE member_no = e.member_no)
           AS total_payments
FROM everyone e
LEFT JOIN valid_contacts c ON c.member_no = e.member_no AND (since IS NULL OR c.seq >= since)
QUALIFY row_number() OVER (PARTITION BY e.member_no ORDER BY c.seq DESC) = 1"""
