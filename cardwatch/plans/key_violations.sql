-- Primary-key values on more than one row.
SELECT 'card_holders' AS table_name, client_id AS key_value, CAST(NULL AS DATE) AS file_date, count(*) AS copies
FROM card_holders WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts', account_num, CAST(NULL AS DATE), count(*)
FROM accounts WHERE account_num IS NOT NULL GROUP BY account_num HAVING count(*) > 1
UNION ALL
SELECT 'cards', rtrim(card_num), CAST(NULL AS DATE), count(*)
FROM cards WHERE card_num IS NOT NULL GROUP BY rtrim(card_num) HAVING count(*) > 1
UNION ALL
SELECT 'terminals', terminal_id, file_date, count(*)
FROM terminals WHERE terminal_id IS NOT NULL GROUP BY terminal_id, file_date HAVING count(*) > 1
