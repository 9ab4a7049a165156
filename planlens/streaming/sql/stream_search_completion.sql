WITH held AS (
  SELECT search_id, unnest(range(page_offset, page_offset + n_plans)) AS place FROM good_pages
), gaps AS (
  SELECT search_id, min(place) AS next_offset
  FROM (
    (SELECT search_id, 0 AS place FROM answers UNION SELECT search_id, place + 1 FROM held)
    EXCEPT SELECT * FROM held
  ) WHERE place >= 0 GROUP BY ALL
), latest AS (
  SELECT search_id, arg_max(total, page_no) FILTER (error_kind IS NULL) AS total,
         arg_max(error_kind IS NOT NULL, page_no) AS halted, max(fetched_at) AS last_fetched_at
  FROM answers GROUP BY ALL
)
SELECT search_id, next_offset, total,
       CASE WHEN next_offset >= total THEN 'whole' WHEN halted THEN 'failed' ELSE 'waiting' END AS status,
       last_fetched_at
FROM gaps JOIN latest USING (search_id)
