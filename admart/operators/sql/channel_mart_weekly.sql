SELECT strftime(date_trunc('week', strptime(bdp_day, '%Y%m%d')), '%Y%m%d') AS week_start,
       sources, channels, device_type,
       count(DISTINCT device_num) AS user_count, count(device_num) AS total_count,
       CAST(count(DISTINCT bdp_day) AS INT) AS active_days
FROM mart_input GROUP BY ALL
