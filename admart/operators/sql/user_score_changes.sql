SELECT bdp_day, "user", uscore,
       lag(bdp_day) OVER (PARTITION BY "user" ORDER BY bdp_day) AS prev_day,
       lag(uscore) OVER (PARTITION BY "user" ORDER BY bdp_day) AS prev_uscore,
       uscore - lag(uscore) OVER (PARTITION BY "user" ORDER BY bdp_day) AS delta
FROM user_scores WHERE "user" IS NOT NULL
