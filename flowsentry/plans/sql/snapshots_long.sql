SELECT *, coalesce(metric = 'traffic' AND rate > 300 AND NOT isnan(rate), false) AS over_limit
FROM readings
