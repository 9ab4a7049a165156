SELECT *, NOT had_error AND collected >= total AS complete
FROM (
  SELECT search_id, sum(n_plans)::BIGINT AS collected,
         arg_max(total, page_no) FILTER (error_kind IS NULL) AS total,
         count(error_kind) > 0 AS had_error
  FROM answers GROUP BY search_id
)
