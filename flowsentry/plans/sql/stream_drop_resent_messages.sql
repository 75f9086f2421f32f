SELECT
    min(message_id) AS least_message_id,
    count(*) AS copies,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM flow_messages
WHERE payload IS NOT NULL
GROUP BY payload
