SELECT *, concat(recency, frequency, value) AS segment
FROM (SELECT *, ceil(5 * count(*) OVER (ORDER BY last_day) / count(*) OVER ())::INT AS recency,
             ceil(5 * count(*) OVER (ORDER BY actions) / count(*) OVER ())::INT AS frequency,
             ceil(5 * count(*) OVER (ORDER BY uscore) / count(*) OVER ())::INT AS value
      FROM (SELECT "user", max(bdp_day) AS last_day, count(*) AS actions, coalesce(sum(uscore), 0)::BIGINT AS uscore
            FROM scored WHERE "user" IS NOT NULL GROUP BY "user"))
