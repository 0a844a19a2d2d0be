SELECT r.release_session, r.release_status, s.stage_name, s.stage_order, r.device_num, r.bdp_day
FROM release_sessions r LEFT JOIN release_stages s ON s.stage_code = r.release_status
