SELECT bdp_day,
       strftime(d - INTERVAL 1 DAY, '%Y%m%d') AS prev_day,
       strftime(d + INTERVAL 1 DAY, '%Y%m%d') AS next_day,
       strftime(d - INTERVAL 7 DAY, '%Y%m%d') AS week_ago_day
FROM (SELECT bdp_day,
             CASE WHEN regexp_full_match(bdp_day, '[0-9]{8}') AND strftime(try_strptime(bdp_day, '%Y%m%d'), '%Y%m%d') = bdp_day
                  THEN try_strptime(bdp_day, '%Y%m%d') END AS d
      FROM (SELECT DISTINCT bdp_day FROM release_sessions))
