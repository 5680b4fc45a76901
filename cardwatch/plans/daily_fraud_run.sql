-- Each transaction day on its own: its valid rows, blacklist and terminal snapshot.
WITH profile AS (
    SELECT rtrim(c.card_num) AS card_num, h.client_id,
           h.last_name || ' ' || h.first_name || ' ' || h.patronymic AS fio,
           h.phone, h.passport_num, h.passport_valid_to, a.account_num, a.valid_to
    FROM cards c
    JOIN accounts a ON c.account_num = a.account_num
    JOIN card_holders h ON h.client_id = a.client
),
runnable AS (
    SELECT DISTINCT file_date AS batch_date FROM card_transactions
    WHERE file_date IN (SELECT file_date FROM passport_blacklist)
      AND file_date IN (SELECT file_date FROM terminals)
),
tx AS (
    SELECT *, file_date AS batch_date FROM card_transactions
    WHERE trans_date IS NOT NULL AND (amt IS NULL OR (CASE WHEN regexp_matches(trim(amt), '^-?[0-9]+([.,][0-9]{1,2})?$') THEN TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10,2)) END) IS NOT NULL)
      AND file_date IN (SELECT batch_date FROM runnable)
),
listed AS (
    SELECT DISTINCT file_date AS batch_date, passport_num FROM passport_blacklist WHERE passport_num IS NOT NULL
),
snap AS (SELECT DISTINCT file_date AS batch_date, terminal_id, terminal_city FROM terminals),
joined AS (
    SELECT t.batch_date, t.trans_id, t.card_num, t.trans_date, p.passport_num, p.passport_valid_to,
           p.valid_to, p.fio, p.phone, l.passport_num IS NOT NULL AS listed
    FROM tx t JOIN profile p ON t.card_num = p.card_num
    LEFT JOIN listed l ON l.batch_date = t.batch_date AND l.passport_num = p.passport_num
),
city_seq AS (
    SELECT t.batch_date, t.trans_id, t.card_num, t.trans_date, s.terminal_city,
           lag(s.terminal_city) OVER w AS prev_city, lag(t.trans_date) OVER w AS prev_date
    FROM tx t JOIN snap s ON t.batch_date = s.batch_date AND t.terminal = s.terminal_id
    WINDOW w AS (PARTITION BY t.batch_date, t.card_num
                 ORDER BY t.trans_date, t.trans_id, t.file_date, s.terminal_city NULLS FIRST)
),
guess_seq AS (
    SELECT *, lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2,
           lag(oper_result, 3) OVER w AS r3, lag(trans_date, 3) OVER w AS d3
    FROM tx
    WINDOW w AS (PARTITION BY batch_date, card_num ORDER BY trans_date, trans_id, file_date)
),
hits AS (
    SELECT batch_date, trans_date AS event_dt, passport_num AS passport, fio, phone,
           'просроченный или заблокированный паспорт' AS event_type
    FROM joined WHERE listed OR coalesce(CAST(passport_valid_to AS TIMESTAMP) < trans_date, false)
    UNION ALL
    SELECT batch_date, trans_date, passport_num, fio, phone, 'недействующий договор'
    FROM joined WHERE CAST(valid_to AS TIMESTAMP) < trans_date
    UNION ALL
    SELECT s.batch_date, s.trans_date, p.passport_num, p.fio, p.phone,
           'cовершение операций в разных городах в течение одного часа'
    FROM city_seq s JOIN profile p ON s.card_num = p.card_num
    WHERE s.terminal_city IS NOT NULL AND s.prev_city IS NOT NULL AND s.terminal_city <> s.prev_city
      AND s.prev_date > s.trans_date - INTERVAL 3600 SECOND
    UNION ALL
    SELECT s.batch_date, s.trans_date, p.passport_num, p.fio, p.phone, 'попытка подбора суммы'
    FROM guess_seq s JOIN profile p ON s.card_num = p.card_num
    WHERE s.oper_result = 'SUCCESS' AND s.r1 = 'REJECT' AND s.r2 = 'REJECT' AND s.r3 = 'REJECT'
      AND s.d3 > s.trans_date - INTERVAL 1200 SECOND
)
SELECT event_dt, passport, fio, phone, event_type, TIMESTAMP '2023-07-01 12:30:00' AS report_dt, batch_date FROM hits
