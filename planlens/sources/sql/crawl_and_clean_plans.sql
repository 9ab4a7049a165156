WITH RECURSIVE service AS (
  SELECT search_id, page_offset, n_plans, total,
         CASE WHEN error_kind IS NULL
              THEN flatten(list_transform(plans, lambda plan: list_distinct(json_keys(plan)))) END AS keys
  FROM answers
  QUALIFY row_number() OVER (PARTITION BY search_id, page_offset ORDER BY page_no) = 1
), sent(search_id, page_no, page_offset) AS (
  SELECT search_id, 1, 0::BIGINT FROM searches SEMI JOIN raw_pages USING (search_id)
  UNION ALL
  SELECT search_id, page_no + 1, page_offset + n_plans
  FROM sent JOIN service USING (search_id, page_offset)
  WHERE n_plans > 0 AND page_offset + n_plans < total
)
SELECT search_id, page_no,
       'Page ' || (page_offset // 25 + 1) || ': got ' || n_plans
         || ' (' || (page_offset + n_plans) || '/' || total || ')' AS progress,
       len(list_filter(keys, lambda k: k NOT IN ('benefits', 'notes', 'Premium', 'rating.source'))) AS n_kept,
       len(keys) - n_kept AS n_dropped
FROM sent LEFT JOIN service USING (search_id, page_offset)
