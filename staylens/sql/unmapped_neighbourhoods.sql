, per_spelling AS (
  SELECT listing_neighbourhood, count(*) AS fact_rows, count(DISTINCT listing_id) AS distinct_listings
  FROM silver_facts
  GROUP BY listing_neighbourhood
), reasons AS (
  SELECT
    p.*,
    CASE
      WHEN p.listing_neighbourhood IS NULL THEN 'missing'
      WHEN NOT EXISTS (SELECT 1 FROM silver_lga_suburbs s WHERE lower(s.suburb_name) = lower(p.listing_neighbourhood)) THEN 'no_suburb'
      WHEN NOT EXISTS (SELECT 1 FROM area_of_suburb a WHERE a.suburb_key = lower(p.listing_neighbourhood)) THEN 'no_area'
    END AS reason
  FROM per_spelling p
)
SELECT listing_neighbourhood, reason, fact_rows, distinct_listings FROM reasons WHERE reason IS NOT NULL
