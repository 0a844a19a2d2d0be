SELECT release_session, sources, impression_ct, click_ct,
       (epoch_us(click_ct) - epoch_us(impression_ct)) / 1000000.0 AS seconds
FROM (SELECT release_session,
             CASE WHEN min(sources) = max(sources) THEN min(sources) END AS sources,
             min(ct) FILTER (WHERE release_status = '03') AS impression_ct,
             min(ct) FILTER (WHERE release_status = '04') AS click_ct
      FROM release_sessions GROUP BY release_session)
WHERE impression_ct IS NOT NULL AND click_ct IS NOT NULL
