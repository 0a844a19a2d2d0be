SELECT device_num, device_type, age_range, gender, area_code, bdp_day AS valid_from,
       lead(bdp_day) OVER (PARTITION BY device_num ORDER BY bdp_day) AS valid_until
FROM (
  SELECT *, lag(bdp_day) OVER d AS previous,
         (device_type IS NOT DISTINCT FROM lag(device_type) OVER d) AND (age_range IS NOT DISTINCT FROM lag(age_range) OVER d)
         AND (gender IS NOT DISTINCT FROM lag(gender) OVER d) AND (area_code IS NOT DISTINCT FROM lag(area_code) OVER d) AS same
  FROM (
    SELECT * FROM mart_input WHERE device_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_num, bdp_day ORDER BY ct DESC NULLS LAST, device_type DESC NULLS LAST,
                               age_range DESC NULLS LAST, gender DESC NULLS LAST, area_code DESC NULLS LAST) = 1)
  WINDOW d AS (PARTITION BY device_num ORDER BY bdp_day)
) WHERE previous IS NULL OR NOT same
