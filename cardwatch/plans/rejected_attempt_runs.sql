-- Runs of two or more consecutive rejects per card.
WITH seq AS (
    SELECT trans_id, card_num, trans_date, oper_result, file_date,
           coalesce(oper_result = 'REJECT', false) AS rej
    FROM card_transactions WHERE trans_date IS NOT NULL
),
numbered AS (
    SELECT *, coalesce(sum(CASE WHEN rej THEN 0 ELSE 1 END) OVER (
               PARTITION BY card_num ORDER BY trans_date, trans_id, file_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
    FROM seq
)
SELECT card_num,
       arg_min(trans_id, (trans_date, trans_id, file_date)) FILTER (WHERE rej) AS first_trans_id,
       min(trans_date) FILTER (WHERE rej) AS started,
       arg_max(trans_id, (trans_date, trans_id, file_date)) FILTER (WHERE rej) AS last_trans_id,
       max(trans_date) FILTER (WHERE rej) AS ended,
       count(*) FILTER (WHERE rej) AS attempts,
       coalesce(bool_or(NOT rej AND oper_result = 'SUCCESS'), false) AS ended_in_success
FROM numbered GROUP BY card_num, run
HAVING count(*) FILTER (WHERE rej) >= 2
