-- Transactions on known cards flagged when the holder's passport is listed.
WITH profile AS (
    SELECT rtrim(c.card_num) AS card_num, h.client_id,
           h.last_name || ' ' || h.first_name || ' ' || h.patronymic AS fio,
           h.phone, h.passport_num, h.passport_valid_to, a.account_num, a.valid_to
    FROM cards c
    JOIN accounts a ON c.account_num = a.account_num
    JOIN card_holders h ON h.client_id = a.client
),
listed AS (SELECT DISTINCT passport_num FROM passport_blacklist WHERE passport_num IS NOT NULL)
SELECT t.trans_id, t.card_num, t.file_date, p.passport_num,
       (l.passport_num IS NOT NULL) AS listed
FROM card_transactions t
JOIN profile p ON t.card_num = p.card_num
LEFT JOIN listed l ON p.passport_num = l.passport_num
