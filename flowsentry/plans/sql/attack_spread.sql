WITH RECURSIVE attacks AS (
    SELECT DISTINCT src_ip, dst_ip, event_time
    FROM timed
    WHERE is_attack AND src_ip IS NOT NULL AND dst_ip NOT IN (SELECT server_ip FROM servers)
),
arrivals(host_ip, arrived_at, hops) USING KEY (host_ip, arrived_at) AS (
    SELECT DISTINCT dst_ip, event_time, 1 FROM attacks JOIN servers ON server_ip = src_ip
    UNION ALL
    SELECT DISTINCT dst_ip, event_time, arrivals.hops + 1
    FROM arrivals
    JOIN attacks ON src_ip = arrivals.host_ip AND event_time >= arrivals.arrived_at
    ANTI JOIN recurring.arrivals AS known
        ON known.host_ip = dst_ip AND known.arrived_at = event_time
)
SELECT host_ip, min(arrived_at) AS reached_at, min(hops) AS hops FROM arrivals GROUP BY host_ip
