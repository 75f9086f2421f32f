WITH RECURSIVE members AS (
    SELECT src_ip, min(src_ip) OVER (PARTITION BY window_start, dst_ip, prediction) AS companion
    FROM timed
    WHERE is_attack AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
    GROUP BY window_start, dst_ip, prediction, src_ip
    HAVING count(DISTINCT write_id) >= 3
),
links AS (
    SELECT src_ip, companion FROM members UNION SELECT companion, src_ip FROM members
),
reached(origin, src_ip) AS (
    SELECT src_ip, src_ip FROM links GROUP BY src_ip HAVING src_ip <= min(companion)
    UNION
    SELECT origin, companion FROM reached JOIN links USING (src_ip)
)
SELECT src_ip, campaign, count(*) OVER (PARTITION BY campaign) AS campaign_sources, waves
FROM (SELECT src_ip, min(origin) AS campaign FROM reached GROUP BY src_ip)
JOIN (SELECT src_ip, count(*) AS waves FROM members GROUP BY src_ip) USING (src_ip)
