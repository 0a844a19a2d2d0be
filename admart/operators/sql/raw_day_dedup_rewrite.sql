SELECT * FROM release_sessions WHERE bdp_day <> (SELECT max(bdp_day) FROM release_sessions)
UNION ALL
SELECT DISTINCT * FROM release_sessions WHERE bdp_day = (SELECT max(bdp_day) FROM release_sessions)
