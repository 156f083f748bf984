, portfolio AS (
  SELECT h.host_id, h.distinct_listings, coalesce(a.distinct_lgas, 0) AS distinct_lgas,
    h.first_seen, h.last_seen, h.active_listings, h.estimated_revenue
  FROM (
    SELECT host_id, count(DISTINCT listing_id) AS distinct_listings,
      min(scraped_date) AS first_seen, max(scraped_date) AS last_seen,
      count(CASE WHEN has_availability THEN 1 END) AS active_listings,
      CAST(sum(CASE WHEN has_availability THEN (30 - availability_30) * price END) AS DECIMAL(38,2)) AS estimated_revenue
    FROM silver_facts WHERE host_id IS NOT NULL GROUP BY host_id
  ) h
  LEFT JOIN (
    SELECT host_id, count(DISTINCT lga_code) AS distinct_lgas
    FROM area_facts WHERE host_id IS NOT NULL GROUP BY host_id
  ) a ON h.host_id = a.host_id
)
SELECT * FROM portfolio
