SELECT o.run_id, o.area, o.hour, i.installed_mw, o.out_mw, i.installed_mw - o.out_mw AS available_mw
FROM outmw o JOIN installed i USING (area)
