SELECT g.bdp_day, g.sources, g.channels, s.stage_code,
       coalesce(c.sessions, 0) AS sessions,
       CASE WHEN coalesce(t.sessions, 0) > 0 THEN coalesce(c.sessions, 0) / t.sessions END AS from_target_rate
FROM (SELECT DISTINCT bdp_day, sources, channels FROM release_sessions
      WHERE release_status IN ('01', '02', '03', '04', '05', '06')) g
CROSS JOIN (VALUES ('01'), ('02'), ('03'), ('04'), ('05'), ('06')) s(stage_code)
LEFT JOIN (SELECT bdp_day, sources, channels, release_status, count(DISTINCT release_session) AS sessions
           FROM release_sessions GROUP BY ALL) c
  ON c.bdp_day = g.bdp_day AND c.sources IS NOT DISTINCT FROM g.sources
 AND c.channels IS NOT DISTINCT FROM g.channels AND c.release_status = s.stage_code
LEFT JOIN (SELECT bdp_day, sources, channels, count(DISTINCT release_session) AS sessions
           FROM release_sessions WHERE release_status = '01' GROUP BY ALL) t
  ON t.bdp_day = g.bdp_day AND t.sources IS NOT DISTINCT FROM g.sources AND t.channels IS NOT DISTINCT FROM g.channels
