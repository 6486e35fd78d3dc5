"""DuckDB SQL equivalents of the `geography` reports."""

from chargebook.reports.members_sql import MEMBER_ENTRIES_CTE
from chargebook.reports.overview_sql import MEMBER_TOTALS

GEOGRAPHICAL_SUMMARY = f"""
WITH {MEMBER_TOTALS},
levels (group_level, region_no, corp_no, charged, paid) AS (
    SELECT 'region_corporation', region_no, corp_no, charged, paid FROM member_totals
    UNION ALL SELECT 'region', region_no, NULL, charged, paid FROM member_totals
    UNION ALL SELECT 'corporation', NULL, corp_no, charged, paid FROM member_totals
)
SELECT group_level, region_no, corp_no, count(*) AS member_count, sum(charged) AS total_charges,
       sum(paid) AS total_payments
FROM levels GROUP BY ALL"""

CORPORATION_PERFORMANCE = f"""
WITH {MEMBER_TOTALS},
scorecards AS (
    SELECT corp_no, corp_name, c.region_no, count(member_no) AS member_count,
           count(*) FILTER (member_no IN (SELECT member_no FROM charges)) AS charging_members,
           coalesce(sum(charged), 0) AS total_charges, coalesce(sum(paid), 0) AS total_payments,
           total_charges - total_payments AS outstanding_balance,
           median(charged::DOUBLE) AS median_member_charges
    FROM corporations c LEFT JOIN member_totals USING (corp_no) GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY region_no ORDER BY total_charges DESC)::INT AS region_rank
FROM scorecards"""

REGION_MONTHLY_RANKING = f"""
WITH {MEMBER_ENTRIES_CTE},
months AS (
    SELECT region_no, month, coalesce(sum(charge_amt), 0) AS total_charges,
           coalesce(sum(payment_amt), 0) AS total_payments
    FROM entries JOIN regions USING (region_no) GROUP BY ALL
)
SELECT this.*,
       rank() OVER (PARTITION BY this.month ORDER BY this.total_charges DESC)::INT AS month_rank,
       (this.total_charges - past.total_charges) / past.total_charges AS yearly_growth
FROM months this LEFT JOIN months past
  ON past.region_no = this.region_no AND past.month = this.month - INTERVAL 1 YEAR
 AND past.total_charges > 0"""

CROSS_REGION_CHARGES = """
SELECT m.region_no AS member_region_no, p.region_no AS provider_region_no,
       count(*) AS charge_count, count(DISTINCT member_no) AS member_count,
       count(DISTINCT provider_no) AS provider_count, coalesce(sum(charge_amt), 0) AS total_charges,
       count(*) / sum(count(*)) OVER (PARTITION BY m.region_no) AS count_share
FROM charges JOIN members m USING (member_no) JOIN providers p USING (provider_no)
WHERE m.region_no IS NOT NULL GROUP BY m.region_no, p.region_no"""

PAYMENT_CHARGE_CORRELATION = f"""
WITH {MEMBER_ENTRIES_CTE},
months AS (
    SELECT region_no, month, sum(charge_amt) AS charged, sum(payment_amt) AS paid
    FROM entries GROUP BY ALL
), pairs AS (
    SELECT region_no, date_diff('month', a.month, b.month) AS lag_months, a.charged, b.paid
    FROM months a JOIN months b USING (region_no)
    WHERE a.charged IS NOT NULL AND b.paid IS NOT NULL
)
SELECT region_no, lag_months, count(paid) AS pair_count,
       CASE WHEN count(paid) >= 3 AND min(paid) < max(paid) AND min(charged) < max(charged)
            THEN corr(charged, paid) END AS correlation
FROM (SELECT region_no, unnest([0, 1, 2, 3]) AS lag_months FROM regions)
LEFT JOIN pairs USING (region_no, lag_months) GROUP BY ALL"""
