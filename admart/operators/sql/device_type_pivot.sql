SELECT bdp_day, sources,
       count(DISTINCT CASE WHEN device_type = '1' THEN device_num END) AS type1_devices,
       count(DISTINCT CASE WHEN device_type = '2' THEN device_num END) AS type2_devices,
       count(DISTINCT CASE WHEN device_type = '3' THEN device_num END) AS type3_devices,
       count(DISTINCT CASE WHEN device_type IS NULL OR device_type NOT IN ('1', '2', '3') THEN device_num END) AS other_devices
FROM mart_input GROUP BY bdp_day, sources
