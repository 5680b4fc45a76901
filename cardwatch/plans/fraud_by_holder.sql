-- One line per flagged holder.
WITH profile AS (
    SELECT rtrim(c.card_num) AS card_num, h.client_id,
           h.last_name || ' ' || h.first_name || ' ' || h.patronymic AS fio,
           h.phone, h.passport_num, h.passport_valid_to, a.account_num, a.valid_to
    FROM cards c
    JOIN accounts a ON c.account_num = a.account_num
    JOIN card_holders h ON h.client_id = a.client
), cities AS (
    SELECT DISTINCT t.terminal_id, t.terminal_city
    FROM terminals t
    JOIN (SELECT terminal_id, max(file_date) AS last_date FROM terminals GROUP BY terminal_id) l
      ON t.terminal_id = l.terminal_id AND t.file_date = l.last_date
), city_seq AS (
    SELECT t.trans_id, t.card_num, t.trans_date, c.terminal_city,
           lag(c.terminal_city) OVER w AS prev_city, lag(t.trans_date) OVER w AS prev_date
    FROM card_transactions t JOIN cities c ON t.terminal = c.terminal_id
    WHERE t.trans_date IS NOT NULL
    WINDOW w AS (PARTITION BY t.card_num
                 ORDER BY t.trans_date, t.trans_id, t.file_date, c.terminal_city NULLS FIRST)
), parsed AS (
    SELECT trans_id, card_num, trans_date, oper_result, file_date
    FROM card_transactions WHERE trans_date IS NOT NULL
),
guess_seq AS (
    SELECT *,
           lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2,
           lag(oper_result, 3) OVER w AS r3, lag(trans_date, 3) OVER w AS d3
    FROM parsed
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, file_date)
),
hits AS (
SELECT t.trans_id, t.card_num, t.trans_date AS event_dt, p.passport_num AS passport, p.fio, p.phone,
       'просроченный или заблокированный паспорт' AS event_type
FROM card_transactions t JOIN profile p ON t.card_num = p.card_num
WHERE t.trans_date IS NOT NULL
  AND (coalesce(p.passport_num IN (SELECT passport_num FROM passport_blacklist WHERE passport_num IS NOT NULL), false) OR coalesce(CAST(p.passport_valid_to AS TIMESTAMP) < t.trans_date, false))
UNION ALL
SELECT t.trans_id, t.card_num, t.trans_date AS event_dt, p.passport_num AS passport, p.fio, p.phone,
       'недействующий договор' AS event_type
FROM card_transactions t JOIN profile p ON t.card_num = p.card_num
WHERE t.trans_date IS NOT NULL AND CAST(p.valid_to AS TIMESTAMP) < t.trans_date
UNION ALL
SELECT s.trans_id, s.card_num, s.trans_date AS event_dt, p.passport_num AS passport, p.fio, p.phone,
       'cовершение операций в разных городах в течение одного часа' AS event_type
FROM city_seq s JOIN profile p ON s.card_num = p.card_num
WHERE s.terminal_city IS NOT NULL AND s.prev_city IS NOT NULL AND s.terminal_city <> s.prev_city
  AND s.prev_date > s.trans_date - INTERVAL 3600 SECOND
UNION ALL
SELECT s.trans_id, s.card_num, s.trans_date AS event_dt, p.passport_num AS passport, p.fio, p.phone,
       'попытка подбора суммы' AS event_type
FROM guess_seq s JOIN profile p ON s.card_num = p.card_num
WHERE s.oper_result = 'SUCCESS' AND s.r1 = 'REJECT' AND s.r2 = 'REJECT' AND s.r3 = 'REJECT'
  AND s.d3 > s.trans_date - INTERVAL 1200 SECOND
),
report AS (SELECT event_dt, passport, fio, phone, event_type FROM hits)
SELECT passport, fio, phone, count(*) AS hits, count(DISTINCT event_type) AS kinds,
       min(event_dt) AS first_event, max(event_dt) AS last_event
FROM report GROUP BY passport, fio, phone
