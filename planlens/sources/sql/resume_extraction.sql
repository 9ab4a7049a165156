WITH RECURSIVE service AS (
  SELECT search_id, page_offset, n_plans, total,
         row_number() OVER (PARTITION BY search_id, page_offset ORDER BY page_no) AS attempt
  FROM answers
), sent(search_id, page_offset, attempt, run) AS (
  SELECT search_id, 0::BIGINT, 1, 1 FROM searches SEMI JOIN raw_pages USING (search_id)
  UNION ALL
  SELECT search_id, page_offset + coalesce(n_plans, 0),
         CASE WHEN total IS NULL THEN attempt + 1 ELSE 1 END,
         CASE WHEN total IS NULL THEN run + 1 ELSE run END
  FROM sent LEFT JOIN service USING (search_id, page_offset, attempt)
  WHERE CASE WHEN total IS NULL THEN run < 3 ELSE n_plans > 0 AND page_offset + n_plans < total END
)
SELECT search_id, max(run) AS n_runs, count(*) AS n_requests,
       coalesce(sum(n_plans), 0)::BIGINT AS n_plans,
       CASE WHEN bool_or(page_offset + n_plans >= total) THEN 'complete'
            WHEN bool_or(n_plans = 0 AND total IS NOT NULL) THEN 'stalled'
            ELSE 'failed' END AS status
FROM sent LEFT JOIN service USING (search_id, page_offset, attempt)
GROUP BY search_id
