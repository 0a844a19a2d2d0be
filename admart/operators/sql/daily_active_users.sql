SELECT bdp_day, count(DISTINCT "user") AS active_users,
       count(DISTINCT "user") FILTER (WHERE uscore IS NOT NULL) AS scored_users,
       count(*) AS actions, CAST(sum(uscore) AS BIGINT) AS total_score
FROM scored GROUP BY bdp_day
