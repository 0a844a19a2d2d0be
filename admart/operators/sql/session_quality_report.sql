SELECT bdp_day, count(*) AS "rows",
       count(*) - count(DISTINCT row(release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day)) AS repeated_rows,
       count(*) FILTER (WHERE device_num IS NULL) AS null_device_rows,
       count(*) FILTER (WHERE release_status IS NULL OR release_status NOT IN ('00', '01', '02', '03', '04', '05', '06')) AS bad_status_rows,
       count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(exts) THEN json_type(exts) = 'OBJECT' END, false)) AS bad_exts_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(idcard, '[0-9]{10}'), false)) AS no_age_rows,
       count(*) FILTER (WHERE ct IS NOT NULL AND strftime(ct AT TIME ZONE 'UTC', '%Y%m%d') <> bdp_day) AS late_rows
FROM (SELECT *, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.idcard') END AS idcard FROM release_sessions)
GROUP BY bdp_day
