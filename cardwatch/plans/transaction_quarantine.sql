-- Transaction rows that cannot enter the warehouse, one row per reason.
SELECT trans_id, file_date, amt, 'bad_amount' AS reason
FROM card_transactions WHERE amt IS NOT NULL AND (CASE WHEN regexp_matches(trim(amt), '^-?[0-9]+([.,][0-9]{1,2})?$') THEN TRY_CAST(replace(trim(amt), ',', '.') AS DECIMAL(10,2)) END) IS NULL
UNION ALL
SELECT trans_id, file_date, amt, 'no_date' FROM card_transactions WHERE trans_date IS NULL
