WITH u AS (SELECT DISTINCT name AS k FROM gen_units), s AS (SELECT DISTINCT item AS k FROM outage_stats)
SELECT 'unit_without_stats' AS side, k AS key_value,
       EXISTS (SELECT 1 FROM s WHERE lower(trim(s.k)) = lower(trim(u.k))) AS near_match
FROM u WHERE k NOT IN (SELECT k FROM s)
UNION ALL
SELECT 'stats_without_unit', k, EXISTS (SELECT 1 FROM u WHERE lower(trim(u.k)) = lower(trim(s.k)))
FROM s WHERE k NOT IN (SELECT k FROM u)
