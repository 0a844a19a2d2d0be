SELECT bdp_day, sources, channels, device_type,
       CAST(grouping(sources, channels, device_type) AS INT) AS grouping_id,
       count(DISTINCT device_num) AS user_count, count(device_num) AS total_count
FROM mart_input GROUP BY bdp_day, CUBE (sources, channels, device_type)
