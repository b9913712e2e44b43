SELECT name, unit_type, name LIKE '%Purchases%' AS matched,
       coalesce(lower(trim(available)) = 'true', false) AS available_in,
       CASE WHEN name LIKE '%Purchases%' THEN false ELSE coalesce(lower(trim(available)) = 'true', false) END
         AS available_out
FROM gen_units
