SELECT bdp_day,
       CASE WHEN idcard IS NULL THEN 'missing'
            WHEN regexp_full_match(idcard, '[0-9]{17}[0-9X]') THEN 'eighteen'
            WHEN regexp_full_match(idcard, '[0-9]{15}') THEN 'fifteen'
            ELSE 'other' END AS id_class,
       count(*) AS "rows", count(DISTINCT idcard) AS distinct_ids
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.idcard') END AS idcard FROM release_sessions)
GROUP BY ALL
