WITH RECURSIVE service AS (
  SELECT search_id, page_offset, http_status, strlen(body) AS body_bytes, n_plans,
         CASE WHEN error_kind IS NOT NULL THEN 'error'
              WHEN page_offset + n_plans >= total THEN 'done'
              WHEN n_plans = 0 THEN 'empty' END AS stop_reason
  FROM answers
  QUALIFY row_number() OVER (PARTITION BY search_id, page_offset ORDER BY page_no) = 1
), sent(search_id, page_no, page_offset) AS (
  SELECT search_id, 1, 0::BIGINT FROM searches SEMI JOIN raw_pages USING (search_id)
  UNION ALL
  SELECT search_id, page_no + 1, page_offset + n_plans
  FROM sent JOIN service USING (search_id, page_offset) WHERE stop_reason IS NULL
)
SELECT search_id, page_no, page_offset, http_status, body_bytes, coalesce(n_plans, 0) AS n_plans,
       CASE WHEN service.n_plans IS NULL THEN 'error' ELSE stop_reason END AS stop_reason
FROM sent LEFT JOIN service USING (search_id, page_offset)
