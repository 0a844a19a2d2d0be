-- Customer detail rows in DuckDB, used as a common table expression by the
-- other statements. Age counts from the business day's year.
SELECT release_session, release_status, device_num, device_type, sources, channels,
       idcard,
       CAST(CAST(substr(bdp_day, 1, 4) AS INT) - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INT) AS INT) AS age,
       CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INT) % 2 AS INT) AS gender,
       area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
FROM (
  SELECT *,
    CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.idcard') END AS idcard,
    CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.area_code') END AS area_code,
    CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.longitude') END AS longitude,
    CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.latitude') END AS latitude,
    CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.matter_id') END AS matter_id,
    CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.model_code') END AS model_code,
    CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.model_version') END AS model_version,
    CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.aid') END AS aid
  FROM release_sessions
  WHERE release_status = '01'
) s
