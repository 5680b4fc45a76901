-- Transactions with the city of their terminal in its latest snapshot.
WITH cities AS (
    SELECT DISTINCT t.terminal_id, t.terminal_city
    FROM terminals t
    JOIN (SELECT terminal_id, max(file_date) AS last_date FROM terminals GROUP BY terminal_id) l
      ON t.terminal_id = l.terminal_id AND t.file_date = l.last_date
)
SELECT t.trans_id, t.trans_date, t.card_num, t.terminal, c.terminal_city, t.file_date
FROM card_transactions t JOIN cities c ON t.terminal = c.terminal_id
