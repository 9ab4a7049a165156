WITH RECURSIVE service AS (
  SELECT search_id, page_offset, page_no, n_plans, total FROM answers
  QUALIFY row_number() OVER (PARTITION BY search_id, page_offset ORDER BY page_no) = 1
), sent(search_id, page_offset) AS (
  SELECT search_id, 0::BIGINT FROM searches SEMI JOIN raw_pages USING (search_id)
  UNION ALL
  SELECT search_id, page_offset + n_plans
  FROM sent JOIN service USING (search_id, page_offset)
  WHERE n_plans > 0 AND page_offset + n_plans < total
)
SELECT search_id, count(*) AS n_requests,
       coalesce(sum(n_plans), 0)::BIGINT AS n_plans,
       coalesce(sum(b.n), 0)::BIGINT AS n_benefit_rows,
       coalesce(sum(d.n), 0)::BIGINT AS n_deductible_rows,
       coalesce(bool_or(page_offset + n_plans >= total), false) AS complete
FROM sent
LEFT JOIN service USING (search_id, page_offset)
LEFT JOIN (SELECT search_id, page_no, count(*) AS n FROM page_sharings GROUP BY ALL) b
  USING (search_id, page_no)
LEFT JOIN (SELECT search_id, page_no, count(*) AS n FROM page_deductibles GROUP BY ALL) d
  USING (search_id, page_no)
GROUP BY search_id
