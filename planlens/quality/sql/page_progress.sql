SELECT search_id, page_no, page_offset, n_plans,
       sum(n_plans) OVER (PARTITION BY search_id ORDER BY page_no)::BIGINT AS collected, total
FROM good_pages
