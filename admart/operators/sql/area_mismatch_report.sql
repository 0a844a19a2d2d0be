SELECT bdp_day, area_code, count(DISTINCT device_num) AS devices,
       count(DISTINCT CASE WHEN substr(idcard, 1, 6) <> area_code THEN device_num END) AS mismatched_devices
FROM detail
WHERE area_code IS NOT NULL AND regexp_matches(idcard, '^[0-9]{6}')
GROUP BY ALL
