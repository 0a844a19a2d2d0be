SELECT source_set, count(*) AS devices, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT device_num, list_sort(list(DISTINCT sources)) AS source_set
      FROM detail WHERE device_num IS NOT NULL AND sources IS NOT NULL GROUP BY device_num)
GROUP BY source_set
