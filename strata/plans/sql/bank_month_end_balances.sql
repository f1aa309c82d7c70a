-- Balance and sweep rate of each bank on the last posting date of each month across all banks.
WITH ends AS (
    SELECT max(postingdate) AS d FROM bank_balance_history
    GROUP BY year(postingdate), month(postingdate)
)
SELECT b.postingdate AS snapshot_date, b.fdiccert,
       CAST(sum(b.newbalance) AS DECIMAL(28,2)) AS bank_aum, max(b.fica_wrate) AS bank_rate
FROM bank_balance_history b JOIN ends e ON e.d = b.postingdate
GROUP BY b.postingdate, b.fdiccert
