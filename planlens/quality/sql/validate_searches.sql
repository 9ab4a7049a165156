WITH checked AS (
  SELECT *, nullif(concat_ws(',',
           CASE WHEN regexp_full_match(fips, '[0-9]{5}') IS NOT TRUE THEN 'fips' END,
           CASE WHEN regexp_full_match(state, '[A-Z]{2}') IS NOT TRUE THEN 'state' END,
           CASE WHEN regexp_full_match(zipcode, '[0-9]{5}') IS NOT TRUE THEN 'zipcode' END,
           CASE WHEN year NOT BETWEEN 1000 AND 9999 THEN 'year' END), '') AS problems,
         first(search_id) OVER (
           PARTITION BY fips, state, zipcode, year, floor(epoch(requested_at) / 86400)
           ORDER BY requested_at, search_id) AS first_id
  FROM slots
)
SELECT search_id,
       CASE WHEN problems IS NOT NULL THEN 'invalid'
            WHEN first_id = search_id THEN 'accepted' ELSE 'repeat' END AS status,
       problems, CASE WHEN status = 'repeat' THEN first_id END AS repeat_of
FROM checked
