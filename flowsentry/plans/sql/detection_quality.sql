SELECT
    server_ip,
    event_time::DATE AS event_date,
    count(*) FILTER (class_index <> 0 AND prediction <> 0) AS caught,
    count(*) FILTER (class_index <> 0 AND prediction = 0) AS missed,
    count(*) FILTER (class_index = 0 AND prediction <> 0) AS false_alarms,
    count(*) FILTER (class_index = 0 AND prediction = 0) AS passed,
    count(*) - caught - missed - false_alarms - passed AS unjudged,
    caught / nullif(caught + missed, 0) AS detection_rate,
    false_alarms / nullif(false_alarms + passed, 0) AS false_alarm_rate
FROM listed LEFT JOIN traffic_classes ON class_name = flow_label
GROUP BY server_ip, event_date
