-- Sequence rules per daily batch with one hour of earlier files as context.
WITH profile AS (
    SELECT rtrim(c.card_num) AS card_num, h.client_id,
           h.last_name || ' ' || h.first_name || ' ' || h.patronymic AS fio,
           h.phone, h.passport_num, h.passport_valid_to, a.account_num, a.valid_to
    FROM cards c
    JOIN accounts a ON c.account_num = a.account_num
    JOIN card_holders h ON h.client_id = a.client
),
cities AS (
    SELECT DISTINCT t.terminal_id, t.terminal_city
    FROM terminals t
    JOIN (SELECT terminal_id, max(file_date) AS last_date FROM terminals GROUP BY terminal_id) l
      ON t.terminal_id = l.terminal_id AND t.file_date = l.last_date
),
timed AS (SELECT * FROM card_transactions WHERE trans_date IS NOT NULL),
starts AS (SELECT file_date AS batch_date, min(trans_date) AS start FROM timed GROUP BY file_date),
members AS (
    SELECT t.*, t.file_date AS batch_date, true AS own FROM timed t
    UNION ALL
    SELECT t.*, s.batch_date, false AS own
    FROM timed t JOIN starts s ON t.file_date < s.batch_date AND t.trans_date >= s.start - INTERVAL 3600 SECOND
),
city_seq AS (
    SELECT m.trans_id, m.card_num, m.trans_date, m.batch_date, m.own, c.terminal_city,
           lag(c.terminal_city) OVER w AS prev_city, lag(m.trans_date) OVER w AS prev_date
    FROM members m JOIN cities c ON m.terminal = c.terminal_id
    WINDOW w AS (PARTITION BY m.batch_date, m.card_num
                 ORDER BY m.trans_date, m.trans_id, m.file_date, c.terminal_city NULLS FIRST)
),
guess_seq AS (
    SELECT *, lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2,
           lag(oper_result, 3) OVER w AS r3, lag(trans_date, 3) OVER w AS d3
    FROM members
    WINDOW w AS (PARTITION BY batch_date, card_num ORDER BY trans_date, trans_id, file_date)
)
SELECT s.trans_id, s.card_num, s.trans_date AS event_dt, p.passport_num AS passport, p.fio, p.phone,
       'cовершение операций в разных городах в течение одного часа' AS event_type, s.batch_date
FROM city_seq s JOIN profile p ON s.card_num = p.card_num
WHERE s.own AND s.terminal_city IS NOT NULL AND s.prev_city IS NOT NULL AND s.terminal_city <> s.prev_city
  AND s.prev_date > s.trans_date - INTERVAL 3600 SECOND
UNION ALL
SELECT s.trans_id, s.card_num, s.trans_date, p.passport_num, p.fio, p.phone,
       'попытка подбора суммы', s.batch_date
FROM guess_seq s JOIN profile p ON s.card_num = p.card_num
WHERE s.own AND s.oper_result = 'SUCCESS' AND s.r1 = 'REJECT' AND s.r2 = 'REJECT' AND s.r3 = 'REJECT'
  AND s.d3 > s.trans_date - INTERVAL 1200 SECOND
