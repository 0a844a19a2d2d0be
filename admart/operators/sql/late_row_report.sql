SELECT bdp_day, CAST(date_diff('day', CAST(ct AT TIME ZONE 'UTC' AS DATE), CAST(try_strptime(bdp_day, '%Y%m%d') AS DATE)) AS INT) AS lag_days,
       count(*) AS "rows", count(DISTINCT release_session) AS sessions
FROM release_sessions WHERE ct IS NOT NULL GROUP BY ALL
