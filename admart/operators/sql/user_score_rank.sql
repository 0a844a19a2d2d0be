SELECT * FROM (
  SELECT bdp_day, "user", uscore, CAST(rank() OVER (PARTITION BY bdp_day ORDER BY uscore DESC) AS INT) AS rank
  FROM user_scores WHERE "user" IS NOT NULL AND uscore IS NOT NULL
) WHERE rank <= 100
