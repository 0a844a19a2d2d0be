SELECT first_day, channels, deepest_stage, sessions, sessions / sum(sessions) OVER (PARTITION BY first_day, channels) AS share
FROM (
  SELECT first_day, channels, deepest_stage, count(*) AS sessions
  FROM (
    SELECT release_session, min(bdp_day) AS first_day,
           CASE WHEN min(channels) = max(channels) THEN min(channels) END AS channels,
           max(CASE WHEN release_status IN ('00', '01', '02', '03', '04', '05', '06') THEN release_status END) AS deepest_stage
    FROM release_sessions GROUP BY release_session
  ) WHERE deepest_stage IS NOT NULL
  GROUP BY ALL
)
