-- Scored actions in DuckDB.
SELECT "user",
       CAST(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 END AS INT) AS uscore,
       bdp_day
FROM user_actions
