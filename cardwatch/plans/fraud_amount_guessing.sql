-- A success right after three rejects within twenty minutes.
WITH profile AS (
    SELECT rtrim(c.card_num) AS card_num, h.client_id,
           h.last_name || ' ' || h.first_name || ' ' || h.patronymic AS fio,
           h.phone, h.passport_num, h.passport_valid_to, a.account_num, a.valid_to
    FROM cards c
    JOIN accounts a ON c.account_num = a.account_num
    JOIN card_holders h ON h.client_id = a.client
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
)
SELECT s.trans_id, s.card_num, s.trans_date AS event_dt, p.passport_num AS passport, p.fio, p.phone,
       'попытка подбора суммы' AS event_type
FROM guess_seq s JOIN profile p ON s.card_num = p.card_num
WHERE s.oper_result = 'SUCCESS' AND s.r1 = 'REJECT' AND s.r2 = 'REJECT' AND s.r3 = 'REJECT'
  AND s.d3 > s.trans_date - INTERVAL 1200 SECOND
