WITH of_pages AS (
  SELECT search_id, count(*) AS n_pages, count(DISTINCT total) AS n_totals,
         count(*) FILTER (n_plans = 0 AND page_offset < total) AS n_stalled_pages,
         count(*) FILTER (page_offset <> expected) AS n_offset_breaks
  FROM (
    SELECT *, lag(page_offset + n_plans, 1, 0) OVER (PARTITION BY search_id ORDER BY page_no) AS expected
    FROM good_pages
  ) GROUP BY ALL
), of_ids AS (
  SELECT search_id, count(*) - count(DISTINCT plan_id) AS n_repeated
  FROM page_plans WHERE has_string_id GROUP BY ALL
), of_premiums AS (
  SELECT search_id, count(*) FILTER (premium < earlier) AS n_drops
  FROM (
    SELECT *, lag(premium) OVER (PARTITION BY search_id ORDER BY page_no, plan_pos) AS earlier
    FROM page_plans WHERE premium IS NOT NULL
  ) GROUP BY ALL
)
SELECT of_pages.*, coalesce(n_repeated, 0) AS n_repeated_plans, coalesce(n_drops, 0) AS n_order_breaks,
       n_totals > 1 OR n_stalled_pages + n_offset_breaks + n_repeated_plans + n_order_breaks > 0 AS suspect
FROM of_pages LEFT JOIN of_ids USING (search_id) LEFT JOIN of_premiums USING (search_id)
