-- Holders linked through a shared passport or phone, transitively.
WITH RECURSIVE edges AS (
    SELECT a.client_id AS src, b.client_id AS dst
    FROM card_holders a JOIN card_holders b
      ON a.passport_num = b.passport_num OR a.phone = b.phone
),
reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
grp AS (SELECT src AS client_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src)
SELECT client_id, group_id, group_size FROM grp WHERE group_size >= 2
