SELECT week_start, sources, deepest_stage, sessions, sessions / sum(sessions) OVER (PARTITION BY week_start, sources) AS share
FROM (
  SELECT strftime(date_trunc('week', strptime(first_day, '%Y%m%d')), '%Y%m%d') AS week_start, sources, deepest_stage, count(*) AS sessions
  FROM (
    SELECT release_session, min(bdp_day) AS first_day,
           CASE WHEN min(sources) = max(sources) THEN min(sources) END AS sources,
           max(CASE WHEN release_status IN ('00', '01', '02', '03', '04', '05', '06') THEN release_status END) AS deepest_stage
    FROM release_sessions GROUP BY release_session
  ) WHERE deepest_stage IS NOT NULL
  GROUP BY ALL
)
