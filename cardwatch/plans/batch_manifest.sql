-- Days in the landing folder and which of their files are present and non-empty.
WITH files AS (
    SELECT regexp_extract(path, '[^/]*$', 0) AS name, length FROM inbox_files
),
counted AS (
    SELECT regexp_extract(name, '^(transactions|passport_blacklist|terminals)_', 1) AS feed,
           CAST(try_strptime(regexp_extract(name, '_([0-9]{8})\.[a-z]+$', 1), '%d%m%Y') AS DATE) AS batch_date,
           length
    FROM files
    WHERE regexp_matches(name, '^(transactions_[0-9]{8}\.txt|passport_blacklist_[0-9]{8}\.xlsx|terminals_[0-9]{8}\.xlsx)$')
),
manifest AS (
    SELECT batch_date,
           bool_or(feed = 'transactions' AND length > 0) AS has_transactions,
           bool_or(feed = 'passport_blacklist' AND length > 0) AS has_blacklist,
           bool_or(feed = 'terminals' AND length > 0) AS has_terminals
    FROM counted WHERE batch_date IS NOT NULL GROUP BY batch_date
)
SELECT batch_date, has_transactions, has_blacklist, has_terminals,
       has_transactions AND has_blacklist AND has_terminals AS complete
FROM manifest
