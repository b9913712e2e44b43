WITH v AS (SELECT source_file, profile, month, day, period, max(value) AS value FROM weather_profiles GROUP BY ALL),
pk AS (SELECT source_file, profile, max(value) AS peak FROM v GROUP BY ALL)
SELECT v.*, pk.peak, CASE WHEN pk.peak <> 0 THEN v.value / pk.peak END AS value_norm
FROM v JOIN pk USING (source_file, profile)
