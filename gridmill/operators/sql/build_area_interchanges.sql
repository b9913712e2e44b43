SELECT l.name, f.area AS from_area, t.area AS to_area, abs(l.rating_down) AS limit_from_to,
       abs(l.rating_up) AS limit_to_from,
       CASE WHEN f.area IS NULL OR t.area IS NULL THEN NULL ELSE f.area = t.area END AS same_area
FROM grid_lines l LEFT JOIN grid_buses f ON f.bus_id = l.from_bus LEFT JOIN grid_buses t ON t.bus_id = l.to_bus
