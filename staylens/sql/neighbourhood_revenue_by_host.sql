, nb_host AS (
  SELECT fs.listing_neighbourhood,
    CAST(sum(CASE WHEN f.has_availability THEN (30 - f.availability_30) * f.price END) AS DECIMAL(38,2)) AS estimated_revenue,
    count(CASE WHEN f.has_availability THEN 1 END) AS active_listings
  FROM silver_facts f
  JOIN listing_snapshot fs ON f.host_id = fs.host_id
  GROUP BY fs.listing_neighbourhood
), neighbourhood_revenue AS (
  SELECT listing_neighbourhood, estimated_revenue, active_listings, CASE WHEN active_listings > 0 AND estimated_revenue IS NOT NULL THEN CAST(CAST(sign(estimated_revenue) * ((2 * abs(CAST(estimated_revenue * 100 AS HUGEINT)) + active_listings) // (2 * active_listings)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_per_active_listing FROM nb_host
)
SELECT * FROM neighbourhood_revenue
