SELECT DISTINCT ug_user AS user_id FROM memberships WHERE ug_group = 'bot' AND ug_user IS NOT NULL
