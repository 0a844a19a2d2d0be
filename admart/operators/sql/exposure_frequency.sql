SELECT bdp_day, sources, CASE WHEN impressions >= 10 THEN '10+' ELSE CAST(impressions AS VARCHAR) END AS frequency,
       count(*) AS devices, sum(impressions)::BIGINT AS impressions
FROM (SELECT bdp_day, sources, device_num, count(DISTINCT release_session) AS impressions
      FROM release_sessions WHERE release_status = '03' AND device_num IS NOT NULL GROUP BY ALL)
GROUP BY ALL
