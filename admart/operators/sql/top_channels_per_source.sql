SELECT * FROM (
  SELECT bdp_day, sources, channels, devices,
         CAST(rank() OVER (PARTITION BY bdp_day, sources ORDER BY devices DESC) AS INT) AS rank
  FROM (SELECT bdp_day, sources, channels, count(DISTINCT device_num) AS devices FROM detail GROUP BY ALL)
) WHERE rank <= 3
