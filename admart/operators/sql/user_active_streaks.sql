SELECT "user", CAST(max_by(len, len * 100000 - start_n) AS INT) AS longest_streak,
       strftime(DATE '1970-01-01' + CAST(arg_max(start_n, len * 100000 - start_n) AS INT), '%Y%m%d') AS streak_start,
       CAST(sum(len) AS INT) AS active_days
FROM (
  SELECT "user", g, count(*) AS len, min(dn) AS start_n
  FROM (SELECT "user", dn, dn - row_number() OVER (PARTITION BY "user" ORDER BY dn) AS g
        FROM (SELECT DISTINCT "user", CAST(date_diff('day', DATE '1970-01-01', CAST(strptime(bdp_day, '%Y%m%d') AS DATE)) AS BIGINT) AS dn
              FROM user_actions WHERE "user" IS NOT NULL))
  GROUP BY "user", g
) GROUP BY "user"
