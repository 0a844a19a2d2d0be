SELECT d.bdp_day, t.sources,
       count(DISTINCT CASE WHEN t.bdp_day = d.bdp_day THEN t.device_num END) AS devices_1d,
       count(DISTINCT t.device_num) AS devices_7d
FROM (SELECT DISTINCT bdp_day FROM detail) d
JOIN detail t
  ON strptime(t.bdp_day, '%Y%m%d') BETWEEN strptime(d.bdp_day, '%Y%m%d') - INTERVAL 6 DAY AND strptime(d.bdp_day, '%Y%m%d')
GROUP BY d.bdp_day, t.sources
