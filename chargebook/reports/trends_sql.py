"""DuckDB SQL equivalents of the `trends` reports."""


def _build_component_sql(name: str) -> str:
    return f"""CASE WHEN count(*) OVER (PARTITION BY region_no) >= 24
                THEN CASE WHEN abs({name} / 11520000) < 0.00001 THEN 0 ELSE {name} / 11520000 END
           END AS {name}"""


def _build_median_sql(expr: str, window: str) -> str:
    sorted_values = f"list_sort(list({expr}) OVER ({window}))"
    count = f"count({expr}) OVER ({window})"
    return f"(({sorted_values}[({count} + 1) // 2] + {sorted_values}[{count} // 2 + 1]) // 2)"


_SERIES_WINDOW = "PARTITION BY region_no"
_ROLLING_WINDOW = (
    f"{_SERIES_WINDOW} ORDER BY t ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING"
)

# Amounts are integers scaled by 11,520,000 so that every division is exact.
DECOMPOSE_PAYMENT_TRENDS = f"""
WITH paid AS (
    SELECT region_no, date_trunc('month', payment_dt)::DATE AS month, sum(payment_amt) AS amount
    FROM payments JOIN members USING (member_no) JOIN regions USING (region_no)
    WHERE payment_dt IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT region_no, min(month) AS first_month,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM paid GROUP BY region_no
), series AS (
    SELECT region_no, month, coalesce(amount, 0) AS total_payments,
           date_diff('month', first_month, month) AS t, (total_payments * 11520000)::HUGEINT AS y,
           y - lag(y, 12) OVER ({_SERIES_WINDOW} ORDER BY month) AS change
    FROM calendar LEFT JOIN paid USING (region_no, month)
), grown AS (
    SELECT *, t * ({_build_median_sql("change", _SERIES_WINDOW)} // 12) AS growth FROM series
), typical AS (
    SELECT *, {_build_median_sql("y - growth", f"{_SERIES_WINDOW}, month(month)")} AS usual FROM grown
), seasons AS (
    SELECT *, usual - sum(usual) FILTER (t < 12) OVER ({_SERIES_WINDOW}) // 12 AS seasonal FROM typical
), trends AS (
    SELECT *, growth + {_build_median_sql("y - growth - seasonal", _ROLLING_WINDOW)} AS trend FROM seasons
)
SELECT region_no, month, total_payments, {_build_component_sql("trend")}, {_build_component_sql("seasonal")}, {_build_component_sql("remainder")}
FROM (SELECT *, y - trend - seasonal AS remainder FROM trends)
"""

# Recursion step k finds the minimum-cost segmentation up to each month with exactly k change points.
PAYMENT_LEVEL_SHIFTS = """
WITH RECURSIVE levels AS (
    SELECT corp_no, date_trunc('month', payment_dt)::DATE AS month, count(*) AS payment_count,
           avg(payment_amt) AS level
    FROM payments JOIN members USING (member_no) JOIN corporations USING (corp_no)
    WHERE payment_dt IS NOT NULL AND payment_amt IS NOT NULL GROUP BY ALL
), series AS (
    SELECT *, row_number() OVER in_order AS t, level - lag(level) OVER in_order AS step
    FROM levels WINDOW in_order AS (PARTITION BY corp_no ORDER BY month)
), wholes AS (
    SELECT corp_no, count(*) AS finish, 2 * ln(count(*)) * avg(step ** 2) AS penalty,
           max(abs(step)) > 1e-14 * max(abs(level)) AS varies
    FROM series GROUP BY corp_no
), segments AS (
    SELECT corp_no, head.t AS start, tail.t AS finish, (finish - start + 1)
           * var_pop(tail.level) OVER (PARTITION BY corp_no, head.t ORDER BY tail.t) AS spread
    FROM series head JOIN series tail USING (corp_no) WHERE head.t <= tail.t
), cuttings (corp_no, finish, best) AS (
    SELECT corp_no, finish, {'cost': spread, 'cuts': []::BIGINT[]} FROM segments WHERE start = 1
    UNION ALL
    SELECT corp_no, s.finish,
           min({'cost': best.cost + penalty + spread, 'cuts': list_append(best.cuts, start)})
    FROM cuttings c JOIN segments s USING (corp_no) JOIN wholes USING (corp_no)
    WHERE varies AND start = c.finish + 1 AND c.finish >= 3 AND s.finish - c.finish >= 3
    GROUP BY corp_no, s.finish
), cheapest AS (
    SELECT corp_no, min(best) AS best FROM cuttings JOIN wholes USING (corp_no, finish) GROUP BY ALL
)
SELECT corp_no, month, payment_count, level AS avg_payment_amt, segment_no,
       avg(level) OVER (PARTITION BY corp_no, segment_no) AS segment_mean, best.cost AS series_cost
FROM (SELECT *, (1 + len([cut FOR cut IN best.cuts IF cut <= t]))::INT AS segment_no
      FROM series JOIN cheapest USING (corp_no))
"""
