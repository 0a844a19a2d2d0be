SELECT bdp_day, "user", uscore,
       CAST(sum(uscore) OVER (PARTITION BY "user" ORDER BY strptime(bdp_day, '%Y%m%d')
                              RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS uscore_7d
FROM user_scores WHERE "user" IS NOT NULL
