-- Transactions on known cards with their profile columns.
WITH profile AS (
    SELECT rtrim(c.card_num) AS card_num, h.client_id,
           h.last_name || ' ' || h.first_name || ' ' || h.patronymic AS fio,
           h.phone, h.passport_num, h.passport_valid_to, a.account_num, a.valid_to
    FROM cards c
    JOIN accounts a ON c.account_num = a.account_num
    JOIN card_holders h ON h.client_id = a.client
)
SELECT t.trans_id, t.trans_date, t.card_num, t.oper_type, t.oper_result, t.terminal, t.file_date,
       p.passport_num, p.passport_valid_to, p.valid_to, p.fio, p.phone
FROM card_transactions t JOIN profile p ON t.card_num = p.card_num
