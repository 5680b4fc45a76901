-- Versions of each terminal over the daily snapshots.
WITH dates AS (
    SELECT file_date,
           row_number() OVER (ORDER BY file_date) AS snap_idx,
           lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT file_date FROM terminals)
),
one AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_date
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY terminal_id, file_date
                 ORDER BY terminal_type NULLS FIRST, terminal_city NULLS FIRST,
                          terminal_address NULLS FIRST) AS r
          FROM terminals)
    WHERE r = 1
),
marked AS (
    SELECT o.*, d.snap_idx,
           CASE WHEN lag(d.snap_idx) OVER w = d.snap_idx - 1
                 AND lag(o.terminal_type) OVER w IS NOT DISTINCT FROM o.terminal_type
                 AND lag(o.terminal_city) OVER w IS NOT DISTINCT FROM o.terminal_city
                 AND lag(o.terminal_address) OVER w IS NOT DISTINCT FROM o.terminal_address
                THEN 0 ELSE 1 END AS is_start
    FROM one o JOIN dates d ON o.file_date = d.file_date
    WINDOW w AS (PARTITION BY o.terminal_id ORDER BY d.snap_idx)
),
grouped AS (
    SELECT *, sum(is_start) OVER (PARTITION BY terminal_id ORDER BY snap_idx
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM marked
),
runs AS (
    SELECT terminal_id, v, min(file_date) AS valid_from, max(snap_idx) AS last_idx,
           any_value(terminal_type) AS terminal_type, any_value(terminal_city) AS terminal_city,
           any_value(terminal_address) AS terminal_address
    FROM grouped GROUP BY terminal_id, v
),
history AS (
    SELECT r.terminal_id, r.valid_from, d.next_date AS valid_to,
           r.terminal_type, r.terminal_city, r.terminal_address
    FROM runs r JOIN dates d ON d.snap_idx = r.last_idx
)
SELECT * FROM history
