SELECT engine, date_trunc('hour', started_at) AS hour_start, count(*) AS n_attempts,
    count(*) FILTER (status = 'error') AS n_errors, count(*) FILTER (status = 'empty') AS n_empty,
    n_errors / n_attempts AS error_rate, avg(duration_ms) AS mean_ms
FROM (SELECT DISTINCT * FROM engine_attempts)
GROUP BY 1, 2
