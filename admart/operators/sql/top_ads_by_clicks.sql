SELECT * FROM (
  SELECT bdp_day, aid, clicks, CAST(rank() OVER (PARTITION BY bdp_day ORDER BY clicks DESC) AS INT) AS rank
  FROM (SELECT bdp_day, aid, count(DISTINCT release_session) AS clicks
        FROM (SELECT bdp_day, release_session, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.aid') END AS aid
              FROM release_sessions WHERE release_status = '04')
        WHERE aid IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
