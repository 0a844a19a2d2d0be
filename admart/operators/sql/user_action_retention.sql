SELECT c.cohort_day, CAST(n.day_n AS INT) AS day_n, c.cohort_size,
       count(DISTINCT p."user") AS retained,
       count(DISTINCT p."user") / c.cohort_size AS retention
FROM (SELECT first_day AS cohort_day, count(*) AS cohort_size
      FROM (SELECT "user", min(bdp_day) AS first_day FROM user_actions WHERE "user" IS NOT NULL GROUP BY "user")
      GROUP BY first_day) c
CROSS JOIN range(1, 8) n(day_n)
LEFT JOIN (SELECT d."user", f.first_day, d.bdp_day
           FROM (SELECT DISTINCT "user", bdp_day FROM user_actions WHERE "user" IS NOT NULL) d
           JOIN (SELECT "user", min(bdp_day) AS first_day FROM user_actions WHERE "user" IS NOT NULL GROUP BY "user") f
             USING ("user")) p
  ON p.first_day = c.cohort_day
 AND strptime(p.bdp_day, '%Y%m%d') = strptime(c.cohort_day, '%Y%m%d') + n.day_n * INTERVAL 1 DAY
GROUP BY c.cohort_day, n.day_n, c.cohort_size
