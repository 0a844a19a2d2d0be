SELECT sources, channels, device_type,
       count(DISTINCT device_num) AS user_count, count(device_num) AS total_count, bdp_day
FROM mart_input GROUP BY bdp_day, sources, channels, device_type
