SELECT DISTINCT * FROM release_sessions
