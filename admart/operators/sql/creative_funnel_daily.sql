SELECT bdp_day, matter_id, impressions, clicks, arrivals, registrations,
       CASE WHEN impressions > 0 THEN clicks / impressions END AS click_rate,
       CASE WHEN impressions > 0 THEN registrations / impressions END AS registration_rate
FROM (
  SELECT bdp_day, matter_id,
         count(DISTINCT release_session) FILTER (WHERE release_status = '03') AS impressions,
         count(DISTINCT release_session) FILTER (WHERE release_status = '04') AS clicks,
         count(DISTINCT release_session) FILTER (WHERE release_status = '05') AS arrivals,
         count(DISTINCT release_session) FILTER (WHERE release_status = '06') AS registrations
  FROM (SELECT bdp_day, release_status, release_session,
               CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.matter_id') END AS matter_id
        FROM release_sessions WHERE release_status IN ('03', '04', '05', '06'))
  WHERE matter_id IS NOT NULL GROUP BY ALL
)
