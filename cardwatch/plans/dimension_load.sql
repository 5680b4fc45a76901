-- Rows and repeated keys per bank dimension; only clean ones load.
SELECT 'card_holders' AS table_name, (SELECT count(*) FROM card_holders) AS rows, d.n AS duplicate_keys, d.n = 0 AS loaded
FROM (SELECT count(*) AS n FROM (SELECT client_id AS k FROM card_holders WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1)) d
UNION ALL
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS rows, d.n AS duplicate_keys, d.n = 0 AS loaded
FROM (SELECT count(*) AS n FROM (SELECT account_num AS k FROM accounts WHERE account_num IS NOT NULL GROUP BY account_num HAVING count(*) > 1)) d
UNION ALL
SELECT 'cards' AS table_name, (SELECT count(*) FROM cards) AS rows, d.n AS duplicate_keys, d.n = 0 AS loaded
FROM (SELECT count(*) AS n FROM (SELECT rtrim(card_num) AS k FROM cards WHERE rtrim(card_num) IS NOT NULL GROUP BY rtrim(card_num) HAVING count(*) > 1)) d
