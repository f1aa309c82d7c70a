-- Members, floor and ceiling of each populated rate tier; NULL rates fall in tier 10.
WITH cur AS (
    SELECT fdiccert, CAST(max(max_savings_rate) * 100 AS DECIMAL(13,4)) AS x
    FROM bank_balance_history
    WHERE postingdate = (SELECT max(postingdate) FROM bank_balance_history) AND newbalance > 0
    GROUP BY fdiccert
), ranked AS (
    SELECT x, row_number() OVER (ORDER BY x NULLS FIRST) AS pos, count(*) OVER () AS n FROM cur
), st AS (
    SELECT (SELECT x FROM ranked WHERE pos = (n + 1) // 2) AS m, (SELECT stddev_pop(x) FROM cur) AS s
    FROM ranked LIMIT 1
), tiered AS (
    SELECT c.x,
           CASE WHEN c.x < st.m - 2 * trunc(0.4 * st.s / 2) THEN 1
                WHEN c.x < st.m - 2 * trunc(0.3 * st.s / 2) THEN 2
                WHEN c.x < st.m - 2 * trunc(0.2 * st.s / 2) THEN 3
                WHEN c.x < st.m - 2 * trunc(0.1 * st.s / 2) THEN 4
                WHEN c.x < 2 * trunc(st.m / 2) THEN 5
                WHEN c.x < st.m + 2 * trunc(0.1 * st.s / 2) THEN 6
                WHEN c.x < st.m + 2 * trunc(0.2 * st.s / 2) THEN 7
                WHEN c.x < st.m + 2 * trunc(0.3 * st.s / 2) THEN 8
                WHEN c.x < st.m + 2 * trunc(0.4 * st.s / 2) THEN 9
                ELSE 10 END AS tier
    FROM cur c, st
)
SELECT CAST(tier AS INTEGER) AS tier, count(*) AS members, min(x) AS floor_bps, max(x) AS ceiling_bps
FROM tiered GROUP BY tier
