-- Located transactions of multi-city cards, per holder group.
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
),
located AS (
    SELECT t.trans_id, t.trans_date, t.card_num, c.terminal_city
    FROM card_transactions t JOIN cities c ON t.terminal = c.terminal_id
),
multi AS (
    SELECT l.card_num, p.fio, p.passport_num AS passport, p.phone
    FROM located l JOIN profile p ON l.card_num = p.card_num
    GROUP BY l.card_num, p.fio, p.passport_num, p.phone
    HAVING count(DISTINCT l.terminal_city) > 1
)
SELECT l.trans_id, l.trans_date, l.card_num, l.terminal_city, m.fio, m.passport, m.phone
FROM located l JOIN multi m ON l.card_num = m.card_num
