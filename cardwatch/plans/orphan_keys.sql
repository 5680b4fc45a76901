-- References that point at no parent row.
SELECT 'account_client' AS relation, client AS key_value, count(*) AS child_rows
FROM accounts WHERE client IS NOT NULL AND client NOT IN (SELECT client_id FROM card_holders WHERE client_id IS NOT NULL)
GROUP BY client
UNION ALL
SELECT 'card_account', account_num, count(*)
FROM cards WHERE account_num IS NOT NULL AND account_num NOT IN (SELECT account_num FROM accounts WHERE account_num IS NOT NULL)
GROUP BY account_num
UNION ALL
SELECT 'transaction_card', card_num, count(*)
FROM card_transactions WHERE card_num IS NOT NULL AND card_num NOT IN (SELECT rtrim(card_num) FROM cards WHERE card_num IS NOT NULL)
GROUP BY card_num
UNION ALL
SELECT 'transaction_terminal', terminal, count(*)
FROM card_transactions WHERE terminal IS NOT NULL AND terminal NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL)
GROUP BY terminal
