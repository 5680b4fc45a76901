-- Existing keys one typing error away from references that point at no parent row.
WITH child AS (
    SELECT 'account_client' AS relation, client AS key_value FROM accounts
    UNION SELECT 'card_account', account_num FROM cards
    UNION SELECT 'transaction_card', card_num FROM card_transactions
    UNION SELECT 'transaction_terminal', terminal FROM card_transactions
    UNION SELECT 'blacklist_holder', passport_num FROM passport_blacklist
), parent AS (
    SELECT 'account_client' AS relation, client_id AS parent_value FROM card_holders
    UNION SELECT 'card_account', account_num FROM accounts
    UNION SELECT 'transaction_card', rtrim(card_num) FROM cards
    UNION SELECT 'transaction_terminal', terminal_id FROM terminals
    UNION SELECT 'blacklist_holder', passport_num FROM card_holders
), found AS (
    SELECT o.relation, o.key_value, p.parent_value,
           CASE WHEN length(o.key_value) > length(p.parent_value) THEN 'added'
                WHEN length(o.key_value) < length(p.parent_value) THEN 'left_out'
                WHEN levenshtein(o.key_value, p.parent_value) = 1 THEN 'replaced' ELSE 'swapped' END AS error
    FROM (SELECT * FROM child c WHERE key_value IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM parent p WHERE p.relation = c.relation AND p.parent_value = c.key_value)) o
    JOIN parent p ON p.relation = o.relation AND damerau_levenshtein(o.key_value, p.parent_value) = 1
)
SELECT relation, key_value, parent_value, error, count(*) OVER (PARTITION BY relation, key_value) AS candidates
FROM found
