-- Month-end balances per bank, one column per month from January 2023 to June 2024.
WITH ends AS (
    SELECT max(postingdate) AS d FROM bank_balance_history GROUP BY year(postingdate), month(postingdate)
), per_bank AS (
    SELECT b.fdiccert, b.postingdate AS d, sum(b.newbalance) AS aum
    FROM bank_balance_history b JOIN ends e ON e.d = b.postingdate
    GROUP BY b.fdiccert, b.postingdate
)
SELECT fdiccert,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 1 THEN aum END) AS DECIMAL(28,2)) AS m2023_01,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 2 THEN aum END) AS DECIMAL(28,2)) AS m2023_02,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 3 THEN aum END) AS DECIMAL(28,2)) AS m2023_03,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 4 THEN aum END) AS DECIMAL(28,2)) AS m2023_04,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 5 THEN aum END) AS DECIMAL(28,2)) AS m2023_05,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 6 THEN aum END) AS DECIMAL(28,2)) AS m2023_06,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 7 THEN aum END) AS DECIMAL(28,2)) AS m2023_07,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 8 THEN aum END) AS DECIMAL(28,2)) AS m2023_08,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 9 THEN aum END) AS DECIMAL(28,2)) AS m2023_09,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 10 THEN aum END) AS DECIMAL(28,2)) AS m2023_10,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 11 THEN aum END) AS DECIMAL(28,2)) AS m2023_11,
       CAST(sum(CASE WHEN year(d) = 2023 AND month(d) = 12 THEN aum END) AS DECIMAL(28,2)) AS m2023_12,
       CAST(sum(CASE WHEN year(d) = 2024 AND month(d) = 1 THEN aum END) AS DECIMAL(28,2)) AS m2024_01,
       CAST(sum(CASE WHEN year(d) = 2024 AND month(d) = 2 THEN aum END) AS DECIMAL(28,2)) AS m2024_02,
       CAST(sum(CASE WHEN year(d) = 2024 AND month(d) = 3 THEN aum END) AS DECIMAL(28,2)) AS m2024_03,
       CAST(sum(CASE WHEN year(d) = 2024 AND month(d) = 4 THEN aum END) AS DECIMAL(28,2)) AS m2024_04,
       CAST(sum(CASE WHEN year(d) = 2024 AND month(d) = 5 THEN aum END) AS DECIMAL(28,2)) AS m2024_05,
       CAST(sum(CASE WHEN year(d) = 2024 AND month(d) = 6 THEN aum END) AS DECIMAL(28,2)) AS m2024_06
FROM per_bank GROUP BY fdiccert
