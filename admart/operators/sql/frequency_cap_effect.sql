SELECT sources, cap, count(*) FILTER (WHERE nr <= cap) AS shown, count(*) FILTER (WHERE nr > cap) AS avoided,
       count(*) FILTER (WHERE nr > cap AND release_session IN (SELECT release_session FROM release_sessions WHERE release_status = '04')) AS clicks_lost,
       count(*) FILTER (WHERE nr > cap AND release_session IN (SELECT release_session FROM release_sessions WHERE release_status = '06')) AS registrations_lost
FROM (SELECT *, row_number() OVER (PARTITION BY device_num, epoch_us(ct) // 86400000000 ORDER BY ct, release_session, sources NULLS FIRST) AS nr
      FROM (SELECT release_session, device_num, sources, min(ct) AS ct FROM release_sessions
            WHERE release_status = '03' AND ct IS NOT NULL AND device_num <> '' GROUP BY ALL)),
     (SELECT unnest(range(1, 11))::INT AS cap)
GROUP BY ALL
