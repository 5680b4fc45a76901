WITH best AS (
  SELECT trans_id, arg_max(is_fraud, (reported_on, is_fraud)) AS is_fraud FROM fraud_labels GROUP BY trans_id
), first AS (
  SELECT card_num, min(trans_date) AS first_fraud FROM card_transactions
  WHERE trans_id IN (SELECT trans_id FROM best WHERE is_fraud = 1) AND trans_date IS NOT NULL GROUP BY card_num
), uses AS (
  SELECT DISTINCT t.terminal, t.card_num, f.first_fraud IS NOT NULL AS hit
  FROM card_transactions t LEFT JOIN first f USING (card_num)
  WHERE t.terminal IS NOT NULL AND t.card_num IS NOT NULL AND t.trans_date IS NOT NULL
    AND (f.first_fraud IS NULL OR t.trans_date < f.first_fraud)
), overall AS (
  SELECT count(DISTINCT card_num) FILTER (hit) / count(DISTINCT card_num) AS share FROM uses
)
SELECT terminal, count(*) AS cards, count(*) FILTER (hit) AS defrauded_cards,
  count(*) FILTER (hit) / count(*) AS share,
  count(*) FILTER (hit) / count(*) / nullif((SELECT share FROM overall), 0) AS lift
FROM uses GROUP BY terminal
