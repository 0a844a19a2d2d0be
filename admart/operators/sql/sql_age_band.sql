SELECT release_session, bdp_day, age, age_range FROM mart_input
