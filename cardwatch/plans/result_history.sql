-- Each timed transaction with the card's three previous results.
SELECT trans_id, card_num, trans_date, oper_result,
       lag(oper_result, 1) OVER w AS result_1,
       lag(oper_result, 2) OVER w AS result_2,
       lag(oper_result, 3) OVER w AS result_3,
       lag(trans_date, 3) OVER w AS date_3
FROM card_transactions
WHERE trans_date IS NOT NULL
WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id, file_date)
