WITH attempts AS (
  SELECT *, search_id IN (SELECT search_id FROM full_searches) AS succeeded,
         row_number() OVER (PARTITION BY fips, state, zipcode, year ORDER BY requested_at, search_id) AS nth
  FROM slots SEMI JOIN raw_pages USING (search_id)
)
SELECT fips, state, zipcode, year, arg_max(search_id, nth) AS last_search_id,
       count(*) - coalesce(max(nth) FILTER (succeeded), 0) AS n_failed,
       max(requested_at) FILTER (succeeded) AS last_success_at
FROM attempts GROUP BY ALL HAVING n_failed > 0
