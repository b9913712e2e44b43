WITH r AS (
  SELECT name AS reserve, upper(direction) AS direction,
         string_split(regexp_replace(regexp_replace(regexp_replace(contributing_devices, '^\(', ''), '\)$', ''),
                                     ', ([^0-9])', '|~|\1', 'g'), '|~|') AS parts
  FROM reserve_defs WHERE contributing_devices IS NOT NULL),
pieces AS (SELECT reserve, direction, list_filter(list_transform(parts, lambda p: trim(p)), lambda p: p <> '') AS parts FROM r),
e AS (SELECT reserve, direction, parts, unnest(generate_series(1, len(parts))) AS i FROM pieces),
m AS (SELECT reserve, direction, parts[i] AS member, min(i) AS position FROM e GROUP BY ALL),
fleet AS (SELECT DISTINCT name FROM gen_units)
SELECT m.reserve, m.direction, CAST(m.position AS INTEGER) AS position, m.member, f.name IS NOT NULL AS in_fleet
FROM m LEFT JOIN fleet f ON f.name = m.member
