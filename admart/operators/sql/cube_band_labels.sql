SELECT m.sources, m.channels, m.device_type, m.age_range, b.band_name, b.min_age, b.max_age, m.gender, m.area_code,
       m.user_count, m.total_count, m.bdp_day
FROM (SELECT bdp_day, sources, channels, device_type, age_range, gender, area_code,
             count(DISTINCT device_num) AS user_count, count(device_num) AS total_count
      FROM mart_input GROUP BY ALL) m
LEFT JOIN age_bands b ON b.band_code = m.age_range
