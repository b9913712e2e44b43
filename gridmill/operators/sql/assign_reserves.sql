WITH r AS (
  SELECT name AS reserve, direction,
         list_filter(list_transform(string_split(regexp_replace(regexp_replace(regexp_replace(
             contributing_devices, '^\(', ''), '\)$', ''), ', ([^0-9])', '|~|\1', 'g'), '|~|'), lambda p: trim(p)),
             lambda p: p <> '') AS parts
  FROM reserve_defs),
prev AS (SELECT DISTINCT reserve, unnest(parts) AS member FROM r WHERE parts IS NOT NULL),
thermal AS (
  SELECT DISTINCT name FROM gen_units
  WHERE lower(unit_type) NOT IN ('pve', 'wt', 'hy', 'ba') AND name NOT LIKE '%Purchases%'),
up AS (SELECT reserve FROM r WHERE upper(direction) = 'UP')
SELECT up.reserve, thermal.name AS member, 'assigned' AS source FROM up, thermal
UNION ALL
SELECT reserve, member, 'kept' AS source FROM prev WHERE member NOT IN (SELECT name FROM thermal)
