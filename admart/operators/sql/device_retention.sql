SELECT c.cohort_day, CAST(n.day_n AS INT) AS day_n, c.cohort_size,
       count(DISTINCT p.device_num) AS retained,
       count(DISTINCT p.device_num) / c.cohort_size AS retention
FROM (SELECT first_day AS cohort_day, count(*) AS cohort_size
      FROM (SELECT device_num, min(bdp_day) AS first_day FROM detail WHERE device_num IS NOT NULL GROUP BY device_num)
      GROUP BY first_day) c
CROSS JOIN range(1, 8) n(day_n)
LEFT JOIN (SELECT d.device_num, f.first_day, d.bdp_day
           FROM (SELECT DISTINCT device_num, bdp_day FROM detail WHERE device_num IS NOT NULL) d
           JOIN (SELECT device_num, min(bdp_day) AS first_day FROM detail WHERE device_num IS NOT NULL GROUP BY device_num) f
             USING (device_num)) p
  ON p.first_day = c.cohort_day
 AND strptime(p.bdp_day, '%Y%m%d') = strptime(c.cohort_day, '%Y%m%d') + n.day_n * INTERVAL 1 DAY
GROUP BY c.cohort_day, n.day_n, c.cohort_size
