SELECT request_id, app_name, strftime(d, '%Y%m%d') AS run_day
FROM (SELECT request_id, app_name,
             unnest(CASE WHEN b = e THEN [b] WHEN b > e THEN [] ELSE generate_series(b, e - INTERVAL 1 DAY, INTERVAL 1 DAY) END) AS d
      FROM (SELECT request_id, app_name,
                   CASE WHEN regexp_full_match(begin_day, '[0-9]{8}') AND strftime(try_strptime(begin_day, '%Y%m%d'), '%Y%m%d') = begin_day
                        THEN try_strptime(begin_day, '%Y%m%d') END AS b,
                   CASE WHEN regexp_full_match(end_day, '[0-9]{8}') AND strftime(try_strptime(end_day, '%Y%m%d'), '%Y%m%d') = end_day
                        THEN try_strptime(end_day, '%Y%m%d') END AS e
            FROM job_requests)
      WHERE b IS NOT NULL AND e IS NOT NULL)
