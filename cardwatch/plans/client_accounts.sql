-- Holders joined to their accounts, with the full name.
SELECT a.account_num, h.client_id,
       h.last_name || ' ' || h.first_name || ' ' || h.patronymic AS fio,
       h.phone, h.passport_num, h.passport_valid_to, a.valid_to
FROM card_holders h JOIN accounts a ON h.client_id = a.client
