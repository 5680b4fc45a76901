-- Per card and day: transactions, rejects, accepted amount and terminals.
WITH dedup AS (
    SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_date, copies
    FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_date) AS r,
                 count(*) OVER (PARTITION BY trans_id) AS copies
          FROM card_transactions)
    WHERE r = 1
)
SELECT card_num, CAST(trans_date AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       CAST(coalesce(sum(CASE WHEN oper_result = 'SUCCESS' THEN CASE WHEN regexp_matches(trim(amt), '^-?[0-9]+([.,][0-9]{1,2})?$') THEN TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10,2)) END END), 0) AS DECIMAL(20,2)) AS success_amount,
       count(DISTINCT terminal) AS terminals
FROM dedup WHERE trans_date IS NOT NULL
GROUP BY card_num, CAST(trans_date AS DATE)
