SELECT request_id, strftime(b, '%Y%m%d') AS begin_norm, strftime(e, '%Y%m%d') AS end_norm,
       b > e AS reversed,
       CAST(CASE WHEN b IS NULL OR e IS NULL THEN NULL WHEN b = e THEN 1 WHEN b > e THEN 0
                 ELSE date_diff('day', CAST(b AS DATE), CAST(e AS DATE)) END AS INT) AS n_days
FROM (SELECT request_id,
             CASE WHEN regexp_full_match(begin_day, '[0-9]{8}') AND strftime(try_strptime(begin_day, '%Y%m%d'), '%Y%m%d') = begin_day
                  THEN try_strptime(begin_day, '%Y%m%d') END AS b,
             CASE WHEN regexp_full_match(end_day, '[0-9]{8}') AND strftime(try_strptime(end_day, '%Y%m%d'), '%Y%m%d') = end_day
                  THEN try_strptime(end_day, '%Y%m%d') END AS e
      FROM job_requests)
