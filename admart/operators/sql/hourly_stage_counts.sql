SELECT date_trunc('hour', ct AT TIME ZONE 'UTC') AS hour_start, release_status, count(*) AS "rows", count(DISTINCT device_num) AS devices
FROM release_sessions WHERE ct IS NOT NULL GROUP BY ALL
