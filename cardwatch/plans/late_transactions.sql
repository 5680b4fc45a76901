-- Rows delivered in the file of a later day.
SELECT trans_id, trans_date, file_date, CAST(date_diff('day', CAST(trans_date AS DATE), file_date) AS INTEGER) AS days_late
FROM card_transactions
WHERE trans_date IS NOT NULL AND CAST(trans_date AS DATE) < file_date
