SELECT c.sources, c.channels, count(*) AS clicks,
       coalesce(sum(first_credit), 0) AS first_credit, coalesce(sum(last_credit), 0) AS last_credit, coalesce(sum(even_credit), 0) AS even_credit
FROM (SELECT DISTINCT device_num, ct, sources, channels FROM release_sessions
      WHERE release_status = '04' AND device_num IS NOT NULL AND ct IS NOT NULL) c
LEFT JOIN (
  SELECT device_num, ct, sources, channels, sum(first_share) AS first_credit, sum(last_share) AS last_credit, sum(even_share) AS even_credit
  FROM (
    SELECT c.*, 1 / count(*) OVER r AS even_share,
           CASE WHEN c.ct = min(c.ct) OVER r THEN 1 / count(*) OVER (PARTITION BY release_session, c.device_num, r.ct, c.ct) ELSE 0 END AS first_share,
           CASE WHEN c.ct = max(c.ct) OVER r THEN 1 / count(*) OVER (PARTITION BY release_session, c.device_num, r.ct, c.ct) ELSE 0 END AS last_share
    FROM (SELECT DISTINCT device_num, ct, sources, channels FROM release_sessions WHERE release_status = '04') c
    JOIN (SELECT DISTINCT release_session, device_num, ct FROM release_sessions WHERE release_status = '06') r
      ON c.device_num = r.device_num AND c.ct <= r.ct
    WINDOW r AS (PARTITION BY release_session, c.device_num, r.ct)
  ) GROUP BY ALL
) s ON c.device_num = s.device_num AND c.ct = s.ct AND c.sources IS NOT DISTINCT FROM s.sources AND c.channels IS NOT DISTINCT FROM s.channels
GROUP BY c.sources, c.channels
