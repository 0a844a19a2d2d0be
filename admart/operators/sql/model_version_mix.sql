SELECT bdp_day, sources, model_code, model_version, count(DISTINCT device_num) AS devices, count(*) AS "rows"
FROM detail GROUP BY ALL
