SELECT * FROM scored
WHERE bdp_day >= strftime(strptime((SELECT max(bdp_day) FROM user_actions), '%Y%m%d') - INTERVAL 6 DAY, '%Y%m%d')
