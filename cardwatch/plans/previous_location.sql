-- Each located transaction with the card's previous located city and time.
WITH cities AS (
    SELECT DISTINCT t.terminal_id, t.terminal_city
    FROM terminals t
    JOIN (SELECT terminal_id, max(file_date) AS last_date FROM terminals GROUP BY terminal_id) l
      ON t.terminal_id = l.terminal_id AND t.file_date = l.last_date
),
seq AS (
    SELECT t.trans_id, t.card_num, t.trans_date, c.terminal_city, t.file_date
    FROM card_transactions t JOIN cities c ON t.terminal = c.terminal_id
    WHERE t.trans_date IS NOT NULL
),
lagged AS (
    SELECT *,
           lag(terminal_city) OVER w AS prev_city,
           lag(trans_date) OVER w AS prev_date
    FROM seq
    WINDOW w AS (PARTITION BY card_num
                 ORDER BY trans_date, trans_id, file_date, terminal_city NULLS FIRST)
)
SELECT trans_id, card_num, trans_date, terminal_city, prev_city, prev_date,
       CAST(date_diff('second', prev_date, trans_date) AS BIGINT) AS gap_seconds
FROM lagged
