SELECT bdp_day, 'idcard' AS field, count(*) AS "rows", count(idcard) AS filled_rows, count(idcard) / count(*) AS share
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.idcard') END AS idcard FROM release_sessions)
GROUP BY bdp_day
UNION ALL
SELECT bdp_day, 'area_code' AS field, count(*) AS "rows", count(area_code) AS filled_rows, count(area_code) / count(*) AS share
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.area_code') END AS area_code FROM release_sessions)
GROUP BY bdp_day
UNION ALL
SELECT bdp_day, 'longitude' AS field, count(*) AS "rows", count(longitude) AS filled_rows, count(longitude) / count(*) AS share
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.longitude') END AS longitude FROM release_sessions)
GROUP BY bdp_day
UNION ALL
SELECT bdp_day, 'latitude' AS field, count(*) AS "rows", count(latitude) AS filled_rows, count(latitude) / count(*) AS share
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.latitude') END AS latitude FROM release_sessions)
GROUP BY bdp_day
UNION ALL
SELECT bdp_day, 'matter_id' AS field, count(*) AS "rows", count(matter_id) AS filled_rows, count(matter_id) / count(*) AS share
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.matter_id') END AS matter_id FROM release_sessions)
GROUP BY bdp_day
UNION ALL
SELECT bdp_day, 'model_code' AS field, count(*) AS "rows", count(model_code) AS filled_rows, count(model_code) / count(*) AS share
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.model_code') END AS model_code FROM release_sessions)
GROUP BY bdp_day
UNION ALL
SELECT bdp_day, 'model_version' AS field, count(*) AS "rows", count(model_version) AS filled_rows, count(model_version) / count(*) AS share
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.model_version') END AS model_version FROM release_sessions)
GROUP BY bdp_day
UNION ALL
SELECT bdp_day, 'aid' AS field, count(*) AS "rows", count(aid) AS filled_rows, count(aid) / count(*) AS share
FROM (SELECT bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.aid') END AS aid FROM release_sessions)
GROUP BY bdp_day
