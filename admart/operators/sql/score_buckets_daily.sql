SELECT bdp_day,
       CASE WHEN uscore IS NULL THEN 'none' WHEN uscore <= 4 THEN '1-4' WHEN uscore <= 19 THEN '5-19'
            WHEN uscore <= 49 THEN '20-49' ELSE '50+' END AS bucket,
       count(*) AS users, CAST(sum(uscore) AS BIGINT) AS score_sum
FROM user_scores WHERE "user" IS NOT NULL GROUP BY ALL
