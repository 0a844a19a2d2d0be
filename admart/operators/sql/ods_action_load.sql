SELECT * FROM user_actions
