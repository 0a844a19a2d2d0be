SELECT bdp_day, age_range, gender, count(*) AS sessions,
       count(*) FILTER (WHERE registered) AS registered,
       count(*) FILTER (WHERE registered) / count(*) AS rate
FROM (
  SELECT t.bdp_day, t.age_range, t.gender, coalesce(r.reg, false) AS registered
  FROM (SELECT release_session, bdp_day, age_range, gender,
               row_number() OVER (PARTITION BY release_session
                                  ORDER BY ct ASC NULLS LAST, bdp_day, age_range NULLS FIRST, gender NULLS FIRST) AS rn
        FROM mart_input) t
  LEFT JOIN (SELECT release_session, bool_or(release_status = '06') AS reg FROM release_sessions GROUP BY 1) r
    USING (release_session)
  WHERE t.rn = 1
) GROUP BY ALL
