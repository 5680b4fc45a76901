-- The two sequence rules, replayed with seven time limits and scored against confirmed fraud.
WITH profile AS (
    SELECT DISTINCT rtrim(c.card_num) AS card_num
    FROM cards c JOIN accounts a ON c.account_num = a.account_num JOIN card_holders h ON h.client_id = a.client
), cities AS (
    SELECT DISTINCT t.terminal_id, t.terminal_city
    FROM terminals t
    JOIN (SELECT terminal_id, max(file_date) AS last_date FROM terminals GROUP BY terminal_id) l
      ON t.terminal_id = l.terminal_id AND t.file_date = l.last_date
), limits AS (
    SELECT CAST(unnest([5, 10, 20, 30, 60, 120, 240]) AS INTEGER) AS limit_minutes
), city_seq AS (
    SELECT t.trans_id, t.card_num, t.trans_date, c.terminal_city,
           lag(c.terminal_city) OVER w AS prev_city, lag(t.trans_date) OVER w AS prev_date
    FROM card_transactions t JOIN cities c ON t.terminal = c.terminal_id
    WHERE t.trans_date IS NOT NULL
    WINDOW w AS (PARTITION BY t.card_num
                 ORDER BY t.trans_date, t.trans_id, t.file_date, c.terminal_city NULLS FIRST)
), guess_seq AS (
    SELECT trans_id, card_num, trans_date, oper_result,
           lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2,
           lag(oper_result, 3) OVER w AS r3, lag(trans_date, 3) OVER w AS d3
    FROM card_transactions WHERE trans_date IS NOT NULL
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, file_date)
), kinds AS (
    SELECT unnest(['cовершение операций в разных городах в течение одного часа', 'попытка подбора суммы']) AS event_type
), hits AS (
    SELECT DISTINCT 'cовершение операций в разных городах в течение одного часа' AS event_type, limit_minutes, trans_id
    FROM city_seq, limits
    WHERE terminal_city <> prev_city AND prev_date > trans_date - to_minutes(limit_minutes)
      AND card_num IN (SELECT card_num FROM profile)
    UNION ALL
    SELECT DISTINCT 'попытка подбора суммы', limit_minutes, trans_id
    FROM guess_seq, limits
    WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
      AND d3 > trans_date - to_minutes(limit_minutes)
      AND card_num IN (SELECT card_num FROM profile)
), label AS (
    SELECT trans_id, max(is_fraud) AS is_fraud
    FROM (SELECT *, max(reported_on) OVER (PARTITION BY trans_id) AS last_on FROM fraud_labels)
    WHERE reported_on = last_on GROUP BY trans_id
), fraud AS (
    SELECT count(DISTINCT t.trans_id) AS n FROM card_transactions t JOIN label l ON t.trans_id = l.trans_id WHERE l.is_fraud = 1
)
SELECT k.event_type, m.limit_minutes, count(h.trans_id) AS flagged, count(l.is_fraud) AS labeled,
       count(*) FILTER (WHERE l.is_fraud = 1) AS confirmed,
       CASE WHEN count(l.is_fraud) > 0
            THEN CAST(count(*) FILTER (WHERE l.is_fraud = 1) AS DOUBLE) / count(l.is_fraud) END AS precision,
       CASE WHEN any_value(f.n) > 0 THEN CAST(count(*) FILTER (WHERE l.is_fraud = 1) AS DOUBLE) / any_value(f.n) END AS recall
FROM kinds k CROSS JOIN limits m CROSS JOIN fraud f
LEFT JOIN hits h ON h.event_type = k.event_type AND h.limit_minutes = m.limit_minutes
LEFT JOIN label l ON l.trans_id = h.trans_id
GROUP BY k.event_type, m.limit_minutes
