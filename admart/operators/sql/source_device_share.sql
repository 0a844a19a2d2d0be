SELECT s.bdp_day, s.sources, s.devices, d.day_devices,
       CASE WHEN d.day_devices > 0 THEN s.devices / d.day_devices END AS share
FROM (SELECT bdp_day, sources, count(DISTINCT device_num) AS devices FROM detail GROUP BY ALL) s
JOIN (SELECT bdp_day, count(DISTINCT device_num) AS day_devices FROM detail GROUP BY ALL) d USING (bdp_day)
