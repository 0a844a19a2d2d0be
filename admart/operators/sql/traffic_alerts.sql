SELECT strftime(day, '%Y%m%d') AS bdp_day, sources, release_status, sessions, expected, spread,
       (sessions - expected) / greatest(1.4826 * spread, 1) AS score, abs((sessions - expected) / greatest(1.4826 * spread, 1)) > 3.5 AS alert
FROM (SELECT *, list_median(list_transform(usual, lambda n: abs(n - expected))) AS spread
      FROM (SELECT *, list_median(usual) AS expected
            FROM (SELECT *, array_agg(sessions) OVER (PARTITION BY sources, release_status ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual
                  FROM (SELECT day, sources, release_status, count(DISTINCT release_session) AS sessions
                        FROM (SELECT DISTINCT sources, release_status, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day
                              FROM release_sessions, (SELECT min(try_strptime(bdp_day, '%Y%m%d')) AS a, max(try_strptime(bdp_day, '%Y%m%d')) AS b FROM release_sessions
                                                      WHERE release_status IN ('01', '02', '03', '04', '05', '06'))
                              WHERE release_status IN ('01', '02', '03', '04', '05', '06')) g
                        LEFT JOIN (SELECT sources AS s, release_status AS r, release_session, try_strptime(bdp_day, '%Y%m%d')::DATE AS d FROM release_sessions)
                          ON s IS NOT DISTINCT FROM sources AND r = release_status AND d = day
                        GROUP BY ALL))))
WHERE len(usual) = 14
