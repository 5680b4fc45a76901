-- One row per transaction id, from its earliest file.
WITH dedup AS (
    SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_date, copies
    FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_date) AS r,
                 count(*) OVER (PARTITION BY trans_id) AS copies
          FROM card_transactions)
    WHERE r = 1
)
SELECT * FROM dedup
