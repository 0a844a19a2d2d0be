SELECT sources, matter_id, n AS impressions, k AS clicks, k / n AS ctr,
       CASE WHEN m > 0 THEN j / m END AS other_ctr,
       CASE WHEN m > 0 AND k + j > 0 AND k + j < n + m
            THEN (k / n - j / m) / sqrt((k + j) / (n + m) * (1 - (k + j) / (n + m)) * (1 / n + 1 / m)) END AS z_score
FROM (
  SELECT *, sum(n) OVER (PARTITION BY sources) - n AS m, sum(k) OVER (PARTITION BY sources) - k AS j
  FROM (
    SELECT sources, matter_id, count(*) AS n,
           count(*) FILTER (WHERE release_session IN (SELECT release_session FROM release_sessions WHERE release_status = '04')) AS k
    FROM (SELECT DISTINCT sources, release_session, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.matter_id') END AS matter_id
          FROM release_sessions WHERE release_status = '03')
    WHERE matter_id IS NOT NULL GROUP BY sources, matter_id)
)
