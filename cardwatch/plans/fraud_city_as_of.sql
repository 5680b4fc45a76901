-- City change within an hour, using the city valid on the transaction's day.
WITH profile AS (
    SELECT rtrim(c.card_num) AS card_num, h.client_id,
           h.last_name || ' ' || h.first_name || ' ' || h.patronymic AS fio,
           h.phone, h.passport_num, h.passport_valid_to, a.account_num, a.valid_to
    FROM cards c
    JOIN accounts a ON c.account_num = a.account_num
    JOIN card_holders h ON h.client_id = a.client
),
dates AS (
    SELECT file_date,
           row_number() OVER (ORDER BY file_date) AS snap_idx,
           lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT file_date FROM terminals)
),
one AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_date
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY terminal_id, file_date
                 ORDER BY terminal_type NULLS FIRST, terminal_city NULLS FIRST,
                          terminal_address NULLS FIRST) AS r
          FROM terminals)
    WHERE r = 1
),
marked AS (
    SELECT o.*, d.snap_idx,
           CASE WHEN lag(d.snap_idx) OVER w = d.snap_idx - 1
                 AND lag(o.terminal_type) OVER w IS NOT DISTINCT FROM o.terminal_type
                 AND lag(o.terminal_city) OVER w IS NOT DISTINCT FROM o.terminal_city
                 AND lag(o.terminal_address) OVER w IS NOT DISTINCT FROM o.terminal_address
                THEN 0 ELSE 1 END AS is_start
    FROM one o JOIN dates d ON o.file_date = d.file_date
    WINDOW w AS (PARTITION BY o.terminal_id ORDER BY d.snap_idx)
),
grouped AS (
    SELECT *, sum(is_start) OVER (PARTITION BY terminal_id ORDER BY snap_idx
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM marked
),
runs AS (
    SELECT terminal_id, v, min(file_date) AS valid_from, max(snap_idx) AS last_idx,
           any_value(terminal_type) AS terminal_type, any_value(terminal_city) AS terminal_city,
           any_value(terminal_address) AS terminal_address
    FROM grouped GROUP BY terminal_id, v
),
history AS (
    SELECT r.terminal_id, r.valid_from, d.next_date AS valid_to,
           r.terminal_type, r.terminal_city, r.terminal_address
    FROM runs r JOIN dates d ON d.snap_idx = r.last_idx
), located AS (
    SELECT t.trans_id, t.trans_date, t.card_num, t.terminal, h.terminal_city, t.file_date
    FROM card_transactions t
    JOIN history h ON t.terminal = h.terminal_id
     AND h.valid_from <= CAST(t.trans_date AS DATE)
     AND (h.valid_to IS NULL OR CAST(t.trans_date AS DATE) < h.valid_to)
    WHERE t.trans_date IS NOT NULL AND t.terminal IS NOT NULL
),
city_seq AS (
    SELECT trans_id, card_num, trans_date, terminal_city,
           lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
    FROM located
    WINDOW w AS (PARTITION BY card_num
                 ORDER BY trans_date, trans_id, file_date, terminal_city NULLS FIRST)
)
SELECT s.trans_id, s.card_num, s.trans_date AS event_dt, p.passport_num AS passport, p.fio, p.phone,
       'cовершение операций в разных городах в течение одного часа' AS event_type
FROM city_seq s JOIN profile p ON s.card_num = p.card_num
WHERE s.terminal_city IS NOT NULL AND s.prev_city IS NOT NULL AND s.terminal_city <> s.prev_city
  AND s.prev_date > s.trans_date - INTERVAL 3600 SECOND
