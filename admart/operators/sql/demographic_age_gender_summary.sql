SELECT bdp_day, age_range, gender, count(DISTINCT device_num) AS user_count, count(device_num) AS total_count
FROM mart_input GROUP BY bdp_day, age_range, gender
