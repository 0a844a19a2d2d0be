-- Mart input: detail columns with the age band.
SELECT sources, channels, device_type, device_num,
       CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2'
            WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4'
            WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range,
       gender, area_code, bdp_day, age, idcard, release_session, ct
FROM detail
