-- Per posting date and bank: summed balance, largest sweep rate and best savings rate.
SELECT postingdate, fdiccert, CAST(sum(newbalance) AS DECIMAL(28,2)) AS balance,
       max(fica_wrate) AS fica_wrate, max(max_savings_rate) AS max_savings_rate
FROM bank_balance_history GROUP BY postingdate, fdiccert
