SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_answers,
       count(*) FILTER (error_kind = 'http') AS n_http,
       count(*) FILTER (error_kind = 'malformed') AS n_malformed,
       count(*) FILTER (error_kind = 'api') AS n_api,
       count(error_kind) / count(*) AS error_share
FROM answers GROUP BY ALL
