-- One row per listed passport with its first listing.
SELECT passport_num, min(entry_dt) AS first_entry_dt, min(file_date) AS first_file_date,
       max(file_date) AS last_file_date, count(DISTINCT entry_dt) AS listings
FROM passport_blacklist WHERE passport_num IS NOT NULL GROUP BY passport_num
