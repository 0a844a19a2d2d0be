SELECT s.release_session, m.deepest_stage, min(s.ct) AS reached_at
FROM release_sessions s
JOIN (SELECT release_session, max(release_status) AS deepest_stage FROM release_sessions
      WHERE release_status IN ('00', '01', '02', '03', '04', '05', '06') GROUP BY release_session) m
  ON s.release_session = m.release_session AND s.release_status = m.deepest_stage
GROUP BY s.release_session, m.deepest_stage
