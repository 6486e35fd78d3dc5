"""DuckDB SQL equivalents of the `categories` reports."""

CATEGORY_MONTHLY_TREND = """
WITH months AS (
    SELECT category_no, category_desc, date_trunc('month', charge_dt)::DATE AS month,
           count(*) AS charge_count, coalesce(sum(charge_amt), 0) AS total_charges
    FROM charges JOIN categories USING (category_no) WHERE charge_dt IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.total_charges - past.total_charges AS total_change
FROM months this LEFT JOIN months past
  ON past.category_no = this.category_no AND past.month = this.month - INTERVAL 1 MONTH"""

CATEGORY_AFFINITY = """
WITH uses AS (
    SELECT member_no, category_no, count(*) OVER (PARTITION BY category_no) AS users
    FROM charges JOIN members USING (member_no) JOIN categories USING (category_no)
    WHERE charge_amt > 0 GROUP BY member_no, category_no
)
SELECT a.category_no AS category_a, b.category_no AS category_b, a.users AS members_a,
       b.users AS members_b, count(*) AS members_both, count(*) / a.users AS confidence,
       count(*) * (SELECT count(DISTINCT member_no) FROM uses) / (a.users * b.users) AS lift
FROM uses a JOIN uses b ON a.member_no = b.member_no AND a.category_no < b.category_no
GROUP BY 1, 2, 3, 4"""
