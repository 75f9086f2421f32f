WITH answers AS (
    SELECT server_ip, date_trunc('minute', event_time) AS minute_start, count(*) AS flows
    FROM listed
    GROUP BY ALL
),
minutes AS (
    SELECT minute_start, sum(flows) AS flows FROM answers GROUP BY minute_start
),
last_answers AS (
    SELECT grid.*, answers.minute_start AS last_answer
    FROM (FROM minutes, servers) AS grid
    ASOF LEFT JOIN answers
        ON answers.server_ip = grid.server_ip AND answers.minute_start <= grid.minute_start
)
SELECT
    server_ip,
    min(minute_start) AS silent_from,
    max(minute_start) + INTERVAL 1 MINUTE AS silent_until,
    count(*) AS silent_minutes,
    sum(flows)::BIGINT AS flows_elsewhere
FROM last_answers
WHERE last_answer IS DISTINCT FROM minute_start
GROUP BY server_ip, last_answer
HAVING silent_minutes >= 30
