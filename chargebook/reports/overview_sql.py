"""DuckDB SQL equivalents of the `overview` reports, using explicit fan-out joins."""


def build_wide_table_sql(members: str, charges: str, payments: str) -> str:
    return f"""
SELECT m.member_no, m.lastname, m.firstname, m.middleinitial, m.street, m.city, m.state_prov,
       m.country, m.mail_code, m.phone_no, m.corp_no, m.region_no, m.issue_dt, m.expr_dt,
       m.prev_balance, m.curr_balance, m.member_code,
       s.* EXCLUDE (member_no),
       if(p.payment_no IS NULL, 'charge', 'payment') AS operation_type,
       region_code, region_name, corp_name, corp_code,
       c.* EXCLUDE (member_no, provider_no, provider_name, provider_code),
       p.payment_no, p.payment_dt, p.payment_amt, p.payment_code,
       c.provider_no, c.provider_name, c.provider_code
FROM {members} m
LEFT JOIN regions USING (region_no)
LEFT JOIN corporations USING (corp_no)
LEFT JOIN statements s ON s.member_no = m.member_no
LEFT JOIN {payments} p ON p.member_no = m.member_no
LEFT JOIN (
    SELECT member_no, charge_no, charge_dt, charge_amt, charge_code, categories.*,
           providers.provider_no, provider_name, provider_code
    FROM {charges} named
    LEFT JOIN categories ON categories.category_no = named.category_no
    LEFT JOIN providers ON providers.provider_no = named.provider_no
) c ON c.member_no = m.member_no"""


def build_rounded_division_sql(dividend: str, divisor: str) -> str:
    """Build a SQL division expression that rounds half away from zero.

    Uses integer arithmetic because DuckDB evaluates decimal division as doubles.
    """
    numerator, denominator = (
        f"abs(({value}) * 10000)::HUGEINT" for value in (dividend, divisor)
    )
    scaled_quotient = (
        f"(2 * {numerator} * 100000000 + {denominator}) // nullif(2 * {denominator}, 0)"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DECIMAL(30, 0) * 0.00000001"


def _build_month_over_month_sql(charges_query: str) -> str:
    return f"""
WITH months AS (
    SELECT member_no, date_trunc('month', charge_dt) AS month, count(*) AS n,
           sum(charge_amt) AS amount, max(charge_dt) AS latest
    FROM ({charges_query}) GROUP BY ALL
)
SELECT this.member_no, coalesce(this.amount, 0) AS current_outstanding_charges,
       this.latest AS last_charge_dt,
       (SELECT max(payment_dt) FROM payments WHERE member_no = this.member_no) AS last_payment_dt,
       this.n AS current_month_charge_count, coalesce(this.amount, 0) AS current_month_charge_amt,
       coalesce(past.n, 0) AS prev_month_charge_count,
       coalesce(past.amount, 0) AS prev_month_charge_amt,
       this.n - past.n AS charge_count_change,
       {build_rounded_division_sql("this.amount - past.amount", "past.amount")} AS charge_amt_change
FROM months this
LEFT JOIN months past ON past.member_no = this.member_no AND past.month = DATE '2024-10-01'
WHERE this.month = DATE '2024-11-01'"""


DENORMALIZED_PAYMENT_INFO = build_wide_table_sql("members", "charges", "payments")

MEMBER_BALANCE = _build_month_over_month_sql(DENORMALIZED_PAYMENT_INFO)

MEMBER_BALANCE_TRUE_TOTALS = _build_month_over_month_sql(
    "FROM charges SEMI JOIN members USING (member_no)"
)

CATEGORY_ANALYSIS = f"""
SELECT category_no, category_desc, count(charge_no) AS charge_count,
       coalesce(sum(charge_amt), 0) AS total_charges,
       coalesce({build_rounded_division_sql("sum(charge_amt)", "count(charge_amt)")}, 0) AS avg_charge_amt
FROM categories LEFT JOIN charges USING (category_no)
GROUP BY category_no, category_desc"""

REGION_SUMMARY = f"""
SELECT region_no, regions.region_name, count(DISTINCT member_no) AS active_members,
       coalesce(sum(charge_amt), 0) AS total_charges,
       coalesce(sum(payment_amt), 0) AS total_payments
FROM regions LEFT JOIN (
    SELECT DISTINCT region_no, member_no, charge_no, charge_amt, payment_no, payment_amt
    FROM ({DENORMALIZED_PAYMENT_INFO})
) USING (region_no)
GROUP BY ALL ORDER BY region_no"""

MEMBER_TOTALS = """
member_totals AS (
    SELECT m.*,
           (SELECT coalesce(sum(charge_amt), 0) FROM charges WHERE member_no = m.member_no)
               AS charged,
           (SELECT coalesce(sum(payment_amt), 0) FROM payments WHERE member_no = m.member_no)
               AS paid
    FROM members m
)"""

REGION_SUMMARY_TRUE_TOTALS = f"""
WITH {MEMBER_TOTALS}
SELECT region_no, region_name, count(member_no) AS active_members,
       count(member_no) / nullif(sum(count(member_no)) OVER (), 0) AS member_share,
       coalesce(sum(charged), 0) AS total_charges, coalesce(sum(paid), 0) AS total_payments
FROM regions LEFT JOIN member_totals USING (region_no)
GROUP BY region_no, region_name ORDER BY region_no"""
