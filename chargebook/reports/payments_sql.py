"""DuckDB SQL equivalents of the `payments` reports."""

MONTHLY_PAYMENT_TRENDS = """
WITH months AS (
    SELECT date_trunc('month', payment_dt)::DATE AS month, count(*) AS payment_count,
           coalesce(sum(payment_amt), 0) AS total_payments, avg(payment_amt) AS avg_payment_amt
    FROM payments WHERE payment_dt IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.avg_payment_amt - past.avg_payment_amt AS avg_change
FROM months this LEFT JOIN months past ON past.month = this.month - INTERVAL 1 MONTH"""

PAYMENT_SEASONALITY = """
WITH dated AS (FROM payments WHERE payment_dt IS NOT NULL)
SELECT month(payment_dt)::INT AS month_of_year, count(*) AS payment_count,
       coalesce(sum(payment_amt), 0) AS total_payments, avg(payment_amt) AS avg_payment_amt,
       avg(payment_amt) / (SELECT nullif(avg(payment_amt), 0) FROM dated) AS seasonal_index
FROM dated GROUP BY 1"""

PEAK_PAYMENT_DAYS = """
WITH days AS (
    SELECT payment_dt::DATE AS day, count(*) AS payment_count,
           coalesce(sum(payment_amt), 0) AS total_payments
    FROM payments WHERE payment_dt IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(payment_count), 0)::BIGINT FROM days
               WHERE day BETWEEN d.day - 28 AND d.day - 1) AS prior_count
    FROM days d
)
SELECT *, prior_count > 0 AND 14 * payment_count >= prior_count AS is_peak,
       rank() OVER (PARTITION BY last_day(day) ORDER BY payment_count DESC)::INT AS month_rank
FROM compared"""

PAYMENT_EXTERNAL_FACTORS = """
WITH days AS (
    SELECT day, count(payment_no) AS n, coalesce(sum(payment_amt), 0) AS paid
    FROM (SELECT unnest(generate_series(min(payment_dt)::DATE, max(payment_dt)::DATE,
                                        INTERVAL 1 DAY))::DATE AS day FROM payments)
    LEFT JOIN payments ON payment_dt::DATE = day GROUP BY day
), relative AS (
    SELECT day, sum(n) OVER month AS weight, n / avg(n) OVER month AS relative_count,
           paid / nullif(avg(paid) OVER month, 0) AS relative_amount
    FROM days WINDOW month AS (PARTITION BY last_day(day)) QUALIFY weight > 0
), calendar AS (
    UNPIVOT (
        SELECT day, isodow(day) IN (6, 7) AS weekend, isodow(day) = 1 AS day_after_weekend,
               day(day) IN (1, 2, 3) AS start_of_month, day(day) = 15 AS mid_month_payday,
               month(day + 3) <> month(day) AS end_of_month,
               strftime(day, '%m-%d') >= '12-24' AS year_end_holidays
        FROM days
    ) ON COLUMNS(* EXCLUDE (day)) INTO NAME factor VALUE holds
), factors AS (
    SELECT day, factor, holds::DOUBLE AS value FROM calendar
    UNION ALL FROM daily_factors WHERE value IS NOT NULL
), pairs AS (
    SELECT factor, weight, round(value - avg(value) OVER month, 12) AS x,
           round(relative_count - avg(relative_count) OVER month, 12) AS c,
           round(relative_amount - avg(relative_amount) OVER month, 12) AS a
    FROM relative JOIN factors USING (day) WINDOW month AS (PARTITION BY factor, last_day(day))
)
SELECT factor, count(*) AS day_count,
       sum(weight * x * c) / nullif(sqrt(sum(weight * x * x) * sum(weight * c * c)), 0)
           AS count_correlation,
       sum(weight * x * c) / nullif(sum(weight * x * x), 0) AS count_effect,
       sum(weight * x * a)
           / nullif(sqrt(sum(weight * x * x) FILTER (a IS NOT NULL) * sum(weight * a * a)), 0)
           AS amount_correlation,
       sum(weight * x * a) / nullif(sum(weight * x * x) FILTER (a IS NOT NULL), 0) AS amount_effect
FROM pairs GROUP BY factor"""

PAYMENT_EXTERNAL_FACTORS = """
WITH days AS (
    SELECT day, count(payment_no) AS n, coalesce(sum(payment_amt), 0) AS amount
    FROM (SELECT unnest(generate_series(min(payment_dt)::DATE, max(payment_dt)::DATE,
                                        INTERVAL 1 DAY))::DATE AS day FROM payments)
    LEFT JOIN payments ON payment_dt::DATE = day GROUP BY day
), measured AS (
    SELECT day, measure, size, avg(size) OVER (PARTITION BY measure, last_day(day)) AS mean
    FROM (SELECT day, 'count' AS measure, n AS size FROM days
          UNION ALL SELECT day, 'amount', amount FROM days)
), pairs AS (
    SELECT factor, measure, value AS x, size / mean AS y
    FROM daily_factors JOIN measured USING (day) WHERE mean > 0 AND isfinite(value)
)
SELECT factor, measure, count(x) AS pair_count,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END
           AS correlation,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS effect
FROM (SELECT DISTINCT factor, unnest(['count', 'amount']) AS measure FROM daily_factors)
LEFT JOIN pairs USING (factor, measure) GROUP BY factor, measure"""
