SELECT bdp_day, device_num, "rows", sessions, share, rank FROM (
  SELECT d.bdp_day, d.device_num, d."rows", d.sessions, d."rows" / t.day_rows AS share,
         CAST(rank() OVER (PARTITION BY d.bdp_day ORDER BY d."rows" DESC) AS INT) AS rank
  FROM (SELECT bdp_day, device_num, count(*) AS "rows", count(DISTINCT release_session) AS sessions
        FROM release_sessions WHERE device_num IS NOT NULL GROUP BY ALL) d
  JOIN (SELECT bdp_day, count(*) AS day_rows FROM release_sessions GROUP BY ALL) t USING (bdp_day)
) WHERE rank <= 5
