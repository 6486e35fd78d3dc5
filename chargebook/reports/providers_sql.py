"""DuckDB SQL equivalents of the `providers` reports."""

PROVIDER_CHARGE_SUMMARY = """
SELECT provider_no, category_no, provider_name, category_desc, count(*) AS charge_count,
       coalesce(sum(charge_amt), 0) AS total_charges, avg(charge_amt) AS avg_charge_amt
FROM charges LEFT JOIN providers USING (provider_no) LEFT JOIN categories USING (category_no)
GROUP BY ALL"""

TOP_PROVIDERS = """
SELECT row_number() OVER (ORDER BY total_charges DESC, provider_no)::INT AS place, *
FROM (
    SELECT provider_no, provider_name, count(*) AS charge_count,
           coalesce(sum(charge_amt), 0) AS total_charges
    FROM charges JOIN providers USING (provider_no) GROUP BY ALL
) QUALIFY place <= 20"""

TOP_PROVIDERS_PER_CATEGORY = """
SELECT *,
       row_number() OVER (PARTITION BY category_no ORDER BY total_charges DESC, provider_no)::INT
           AS amount_place,
       row_number() OVER (PARTITION BY category_no ORDER BY charge_count DESC, provider_no)::INT
           AS frequency_place
FROM (
    SELECT category_no, provider_no, provider_name, count(*) AS charge_count,
           coalesce(sum(charge_amt), 0) AS total_charges, count(DISTINCT member_no) AS member_count
    FROM charges JOIN providers USING (provider_no) JOIN categories USING (category_no)
    GROUP BY ALL
) QUALIFY amount_place <= 5 OR frequency_place <= 5"""

PROVIDER_CONCENTRATION = """
WITH totals AS (
    SELECT provider_no, sum(charge_amt) AS total_charges
    FROM charges JOIN providers USING (provider_no) GROUP BY ALL HAVING total_charges > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS place,
           sum(total_charges) OVER ranking AS cumulative_charges,
           sum(total_charges) OVER () AS grand_total
    FROM totals WINDOW ranking AS (ORDER BY total_charges DESC, provider_no)
)
SELECT * EXCLUDE (grand_total), cumulative_charges / grand_total AS cumulative_share,
       CASE WHEN cumulative_charges - total_charges < 0.80 * grand_total THEN 'A'
            WHEN cumulative_charges - total_charges < 0.95 * grand_total THEN 'B'
            ELSE 'C' END AS tier
FROM ranked"""
