WITH readings AS (
  SELECT fips, state, zipcode, year, plan_id, requested_at, premium
  FROM listings JOIN slots USING (search_id) WHERE premium IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY fips, state, zipcode, year, plan_id, requested_at ORDER BY search_id DESC) = 1
), stretches AS (
  SELECT * EXCLUDE (requested_at), min(requested_at) AS valid_from, count(*) AS n_seen
  FROM (
    SELECT *, row_number() OVER (PARTITION BY fips, state, zipcode, year, plan_id ORDER BY requested_at)
            - row_number() OVER (PARTITION BY fips, state, zipcode, year, plan_id, premium
                                 ORDER BY requested_at) AS stretch
    FROM readings
  ) GROUP BY ALL
)
SELECT fips, state, zipcode, year, plan_id, (row_number() OVER series)::INT AS version, premium,
       valid_from, lead(valid_from) OVER series AS valid_to, n_seen
FROM stretches
WINDOW series AS (PARTITION BY fips, state, zipcode, year, plan_id ORDER BY valid_from)
