-- Banks, lower median, population deviation and range of current best rates in basis points.
WITH cur AS (
    SELECT fdiccert, CAST(max(max_savings_rate) * 100 AS DECIMAL(13,4)) AS x
    FROM bank_balance_history
    WHERE postingdate = (SELECT max(postingdate) FROM bank_balance_history) AND newbalance > 0
    GROUP BY fdiccert
), ranked AS (
    SELECT x, row_number() OVER (ORDER BY x NULLS FIRST) AS pos, count(*) OVER () AS n FROM cur
)
SELECT (SELECT count(*) FROM cur) AS banks,
       (SELECT x FROM ranked WHERE pos = (n + 1) // 2) AS median_bps,
       (SELECT stddev_pop(x) FROM cur) AS stddev_bps,
       (SELECT min(x) FROM cur) AS min_bps,
       (SELECT max(x) FROM cur) AS max_bps
