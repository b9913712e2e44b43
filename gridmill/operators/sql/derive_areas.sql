SELECT b.bus_id, b.name, b.name AS area, b.area AS old_area,
       CASE WHEN b.bus_id = (SELECT min(bus_id) FROM grid_buses) THEN 'REF' ELSE b.bus_type END AS bus_type,
       CASE WHEN b.area IS NULL THEN NULL
            ELSE (SELECT count(*) FROM grid_buses c WHERE c.area = b.area) END AS n_buses_in_old_area
FROM grid_buses b
