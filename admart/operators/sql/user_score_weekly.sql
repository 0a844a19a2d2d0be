SELECT strftime(date_trunc('week', strptime(bdp_day, '%Y%m%d')), '%Y%m%d') AS week_start, "user",
       CAST(sum(uscore) AS BIGINT) AS uscore, CAST(count(DISTINCT bdp_day) AS INT) AS active_days
FROM scored GROUP BY ALL
