SELECT bdp_day, count(*) AS active_devices,
       count(*) FILTER (WHERE bdp_day = first_day) AS new_devices,
       count(*) - count(*) FILTER (WHERE bdp_day = first_day) AS returning_devices
FROM (SELECT device_num, bdp_day, min(bdp_day) OVER (PARTITION BY device_num) AS first_day
      FROM (SELECT DISTINCT device_num, bdp_day FROM release_sessions WHERE device_num IS NOT NULL))
GROUP BY bdp_day
