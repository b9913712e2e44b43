SELECT case_id, quantity, kind, count(DISTINCT name) AS n_components, count(DISTINCT ts) AS n_hours,
       sum(value) AS total, count(*) FILTER (WHERE value IS NULL) AS n_null
FROM realized GROUP BY ALL
