-- Terminal snapshots with surrogate ids; snapshots repeating a terminal are not loaded.
WITH bad AS (SELECT DISTINCT file_date FROM terminals GROUP BY file_date, terminal_id HAVING count(*) > 1)
SELECT file_date, CAST(row_number() OVER (PARTITION BY file_date ORDER BY terminal_id) AS BIGINT) AS id,
       terminal_id, terminal_type, terminal_city, terminal_address,
       TIMESTAMP '2023-07-01 12:30:00' AS create_dt, TIMESTAMP '2999-12-31 23:59:59' AS update_dt
FROM terminals WHERE file_date NOT IN (SELECT file_date FROM bad)
