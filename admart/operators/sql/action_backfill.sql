SELECT 'scored_actions' AS table_name, bdp_day, count(*) AS row_count FROM scored GROUP BY bdp_day
UNION ALL
SELECT 'user_scores', bdp_day, count(*) FROM user_scores GROUP BY bdp_day
