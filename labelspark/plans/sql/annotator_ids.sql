-- Each login email with its label file id.
SELECT email, 'user_' || substr(md5(email), 1, 8) AS annotator_id FROM annotators
