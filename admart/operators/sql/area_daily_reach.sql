SELECT bdp_day, area_code, count(DISTINCT device_num) AS devices,
       count(DISTINCT CASE WHEN regexp_full_match(idcard, '[0-9]{17}[0-9X]') THEN idcard END) AS persons,
       count(*) AS "rows"
FROM detail GROUP BY ALL
