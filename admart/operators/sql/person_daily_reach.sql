SELECT bdp_day, sources,
       count(DISTINCT CASE WHEN regexp_full_match(idcard, '[0-9]{17}[0-9X]') THEN idcard END) AS persons,
       count(DISTINCT device_num) AS devices,
       count(*) FILTER (WHERE idcard IS NULL OR NOT regexp_full_match(idcard, '[0-9]{17}[0-9X]')) AS rows_without_person
FROM detail GROUP BY ALL
