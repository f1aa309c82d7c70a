-- Clean balances: distinct rows with a present, non-negative balance.
SELECT DISTINCT * FROM bank_balance_history WHERE newbalance >= 0
