-- Balance rows exactly one year before the latest posting date, month ends aligned.
SELECT postingdate, fdiccert, newbalance AS balance_previous_1y
FROM bank_balance_history
WHERE CAST(postingdate + INTERVAL 1 DAY + INTERVAL 12 MONTH AS DATE)
      = CAST((SELECT max(postingdate) FROM bank_balance_history) + INTERVAL 1 DAY AS DATE)
