SELECT release_session, release_status,
       CASE WHEN coalesce(device_num, '') = '' AND device_nums = 1 THEN a_device ELSE device_num END AS device_num,
       CASE WHEN coalesce(device_type, '') = '' AND device_types = 1 THEN a_type ELSE device_type END AS device_type,
       CASE WHEN coalesce(sources, '') = '' AND sources_n = 1 THEN a_source ELSE sources END AS sources,
       CASE WHEN coalesce(channels, '') = '' AND channels_n = 1 THEN a_channel ELSE channels END AS channels,
       exts, ct, bdp_day
FROM release_sessions JOIN (
  SELECT release_session,
         count(DISTINCT nullif(device_num, '')) AS device_nums, max(nullif(device_num, '')) AS a_device,
         count(DISTINCT nullif(device_type, '')) AS device_types, max(nullif(device_type, '')) AS a_type,
         count(DISTINCT nullif(sources, '')) AS sources_n, max(nullif(sources, '')) AS a_source,
         count(DISTINCT nullif(channels, '')) AS channels_n, max(nullif(channels, '')) AS a_channel
  FROM release_sessions GROUP BY release_session) USING (release_session)
