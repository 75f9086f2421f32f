SELECT
    topic_partition,
    count(*) AS messages,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(log_offset) AS first_offset,
    max(log_offset) AS last_offset,
    last_offset - first_offset + 1 - count(DISTINCT log_offset) AS missing_offsets,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    messages / nullif(epoch(last_sent_at - first_sent_at), 0) AS messages_per_sec,
    (
        SELECT count(*) / nullif(epoch(max(sent_at) - min(sent_at)), 0) FROM flow_messages
    ) AS topic_messages_per_sec
FROM flow_messages
GROUP BY topic_partition
