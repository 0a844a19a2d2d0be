SELECT bdp_day, matter_id,
       count(DISTINCT release_session) FILTER (WHERE release_status = '03') AS impressions,
       count(DISTINCT release_session) FILTER (WHERE release_status = '04') AS clicks,
       CASE WHEN count(DISTINCT release_session) FILTER (WHERE release_status = '03') > 0
            THEN count(DISTINCT release_session) FILTER (WHERE release_status = '04')
                 / count(DISTINCT release_session) FILTER (WHERE release_status = '03') END AS ctr
FROM (SELECT bdp_day, release_status, release_session,
             CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.matter_id') END AS matter_id
      FROM release_sessions WHERE release_status IN ('03', '04'))
WHERE matter_id IS NOT NULL GROUP BY ALL
