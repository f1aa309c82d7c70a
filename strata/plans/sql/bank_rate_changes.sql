-- Changes of each bank's best savings rate between its posting dates with a rate.
WITH best AS (SELECT fdiccert, postingdate, max(max_savings_rate) AS rate FROM bank_balance_history
              WHERE newbalance > 0 AND max_savings_rate IS NOT NULL GROUP BY 1, 2)
SELECT b.fdiccert, b.postingdate, p.postingdate AS prev_postingdate, p.rate AS prev_rate, b.rate, (b.rate - p.rate) * 100 AS change_bps
FROM best b JOIN best p ON p.fdiccert = b.fdiccert
 AND p.postingdate = (SELECT max(x.postingdate) FROM best x WHERE x.fdiccert = b.fdiccert AND x.postingdate < b.postingdate)
WHERE b.rate <> p.rate
