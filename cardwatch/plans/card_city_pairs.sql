-- Fast moves between two cities per (from, to) pair.
WITH cities AS (
    SELECT DISTINCT t.terminal_id, t.terminal_city
    FROM terminals t
    JOIN (SELECT terminal_id, max(file_date) AS last_date FROM terminals GROUP BY terminal_id) l
      ON t.terminal_id = l.terminal_id AND t.file_date = l.last_date
),
seq AS (
    SELECT t.trans_id, t.card_num, t.trans_date, c.terminal_city,
           lag(c.terminal_city) OVER w AS prev_city, lag(t.trans_date) OVER w AS prev_date
    FROM card_transactions t JOIN cities c ON t.terminal = c.terminal_id
    WHERE t.trans_date IS NOT NULL
    WINDOW w AS (PARTITION BY t.card_num
                 ORDER BY t.trans_date, t.trans_id, t.file_date, c.terminal_city NULLS FIRST)
)
SELECT prev_city AS from_city, terminal_city AS to_city, count(*) AS hops, count(DISTINCT card_num) AS cards
FROM seq
WHERE terminal_city IS NOT NULL AND prev_city IS NOT NULL AND terminal_city <> prev_city
  AND date_diff('second', prev_date, trans_date) < 3600
GROUP BY prev_city, terminal_city
