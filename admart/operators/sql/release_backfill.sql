SELECT 'detail' AS table_name, bdp_day, count(*) AS row_count FROM detail GROUP BY bdp_day
UNION ALL
SELECT 'channel_mart', bdp_day, count(*) FROM (SELECT DISTINCT bdp_day, sources, channels, device_type FROM mart_input) GROUP BY bdp_day
UNION ALL
SELECT 'demographic_mart', bdp_day, count(*)
FROM (SELECT DISTINCT bdp_day, sources, channels, device_type, age_range, gender, area_code FROM mart_input) GROUP BY bdp_day
