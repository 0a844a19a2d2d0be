SELECT * FROM release_sessions
