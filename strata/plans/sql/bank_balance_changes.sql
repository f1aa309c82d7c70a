-- Day-over-day change of each bank's summed deposits between consecutive posting dates.
WITH d AS (
    SELECT fdiccert, postingdate, CAST(sum(newbalance) AS DECIMAL(28,2)) AS balance
    FROM bank_balance_history GROUP BY fdiccert, postingdate
), p AS (
    SELECT d.*, (SELECT max(e.postingdate) FROM d e WHERE e.fdiccert = d.fdiccert AND e.postingdate < d.postingdate) AS prev_postingdate
    FROM d
)
SELECT p.fdiccert, p.postingdate, p.balance, p.prev_postingdate, q.balance AS prev_balance,
       CAST(p.balance - q.balance AS DECIMAL(29,2)) AS change
FROM p LEFT JOIN d q ON q.fdiccert = p.fdiccert AND q.postingdate = p.prev_postingdate
