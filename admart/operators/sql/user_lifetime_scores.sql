SELECT "user", CAST(sum(uscore) AS BIGINT) AS uscore, count(uscore) AS scored_actions, count(*) AS all_actions,
       CAST(count(DISTINCT bdp_day) AS INT) AS active_days, min(bdp_day) AS first_day, max(bdp_day) AS last_day
FROM scored GROUP BY "user"
