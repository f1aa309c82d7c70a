-- Balance rows on the table-wide latest posting date.
SELECT postingdate, fdiccert, max_savings_rate, newbalance, fica_wrate
FROM bank_balance_history
WHERE postingdate = (SELECT max(postingdate) FROM bank_balance_history)
