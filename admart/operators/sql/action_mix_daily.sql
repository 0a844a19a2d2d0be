SELECT a.bdp_day, a.action, a."rows", a.users, w.weight, w.weight IS NOT NULL AS scored
FROM (SELECT bdp_day, action, count(*) AS "rows", count(DISTINCT "user") AS users FROM user_actions GROUP BY ALL) a
LEFT JOIN action_weights w ON w.action = a.action
