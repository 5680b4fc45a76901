-- Known cards used in more than one city, per holder group.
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
)
SELECT t.card_num, p.fio, p.passport_num AS passport, p.phone,
       count(DISTINCT c.terminal_city) AS n_cities
FROM card_transactions t
JOIN cities c ON t.terminal = c.terminal_id
JOIN profile p ON t.card_num = p.card_num
GROUP BY t.card_num, p.fio, p.passport_num, p.phone
HAVING count(DISTINCT c.terminal_city) > 1
