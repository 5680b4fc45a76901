-- Third consecutive night-time internet payment of a card within an hour.
WITH types AS (
    SELECT t.terminal_id, min(t.terminal_type) AS terminal_type
    FROM terminals t
    JOIN (SELECT terminal_id, max(file_date) AS last_date FROM terminals GROUP BY terminal_id) l
      ON t.terminal_id = l.terminal_id AND t.file_date = l.last_date
    GROUP BY t.terminal_id
),
seq AS (
    SELECT c.trans_id, c.card_num, c.trans_date, c.file_date, c.terminal,
           CASE WHEN regexp_matches(trim(c.amt), '^-?[0-9]+([.,][0-9]{1,2})?$')
                THEN TRY_CAST(replace(trim(c.amt), ',', '.') AS DECIMAL(10,2)) END AS amount,
           coalesce(upper(y.terminal_type) = 'ECOM', false) AND coalesce(upper(c.oper_type) = 'PAYMENT', false)
             AND hour(c.trans_date) < 6 AS night_ecom
    FROM card_transactions c LEFT JOIN types y ON c.terminal = y.terminal_id
    WHERE c.trans_date IS NOT NULL
),
lagged AS (
    SELECT *, lag(night_ecom, 1) OVER w AS f1, lag(night_ecom, 2) OVER w AS f2,
           lag(trans_date, 2) OVER w AS burst_start,
           lag(amount, 1) OVER w AS a1, lag(amount, 2) OVER w AS a2
    FROM seq
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, file_date)
)
SELECT trans_id, card_num, trans_date AS event_dt, terminal, burst_start,
       CAST(amount + a1 + a2 AS DECIMAL(12,2)) AS burst_amount
FROM lagged
WHERE night_ecom AND f1 AND f2 AND burst_start > trans_date - INTERVAL 3600 SECOND
