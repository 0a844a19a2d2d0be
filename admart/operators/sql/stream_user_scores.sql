SELECT * FROM user_scores
