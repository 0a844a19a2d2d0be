SELECT a.bdp_day, a.sources, a.channels, a.device_type, a.user_count, a.prev_day,
       b.user_count AS prev_user_count, b.total_count AS prev_total_count,
       a.user_count - b.user_count AS user_change
FROM (
  SELECT *, strftime(strptime(bdp_day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS prev_day
  FROM (SELECT bdp_day, sources, channels, device_type, count(DISTINCT device_num) AS user_count, count(device_num) AS total_count
        FROM mart_input GROUP BY ALL)
) a
LEFT JOIN (SELECT bdp_day, sources, channels, device_type, count(DISTINCT device_num) AS user_count, count(device_num) AS total_count
           FROM mart_input GROUP BY ALL) b
  ON b.bdp_day = a.prev_day AND b.sources IS NOT DISTINCT FROM a.sources
 AND b.channels IS NOT DISTINCT FROM a.channels AND b.device_type IS NOT DISTINCT FROM a.device_type
