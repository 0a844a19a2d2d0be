SELECT release_session, stages, stages[len(stages)] AS deepest_stage, first_ct, last_ct, first_day, "rows", sources
FROM (
  SELECT release_session,
         list_sort(list_distinct(list(CASE WHEN release_status IN ('00', '01', '02', '03', '04', '05', '06') THEN release_status END))) AS stages,
         min(ct) AS first_ct, max(ct) AS last_ct, min(bdp_day) AS first_day, count(*) AS "rows",
         CASE WHEN min(sources) = max(sources) THEN min(sources) END AS sources
  FROM release_sessions GROUP BY release_session
)
