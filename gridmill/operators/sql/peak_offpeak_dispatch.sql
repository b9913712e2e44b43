SELECT case_id, kind, name,
       CASE WHEN hour(ts) BETWEEN 6 AND 21 THEN 'peak' ELSE 'offpeak' END AS block,
       sum(value) AS mwh, count(*) AS hours
FROM realized WHERE quantity = 'ActivePowerVariable' GROUP BY ALL
