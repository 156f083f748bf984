, lga_measures AS (
  SELECT lga_code, CAST(sum(CASE WHEN has_availability THEN (30 - availability_30) * price END) AS DECIMAL(38,2)) AS estimated_revenue,
    count(CASE WHEN has_availability THEN 1 END) AS active_listings,
    CAST(sum(30 - availability_30) AS BIGINT) AS total_stays
  FROM area_facts
  GROUP BY lga_code
), lga_revenue AS (
  SELECT lga_code, estimated_revenue, active_listings, CASE WHEN active_listings > 0 AND estimated_revenue IS NOT NULL THEN CAST(CAST(sign(estimated_revenue) * ((2 * abs(CAST(estimated_revenue * 100 AS HUGEINT)) + active_listings) // (2 * active_listings)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_per_active_listing
  FROM lga_measures
)
SELECT r.lga_code, c.lga_name, CASE WHEN r.revenue_per_active_listing IS NULL THEN NULL WHEN abs(r.revenue_per_active_listing) >= 1000000 THEN '$###,###.##' ELSE '$' || CASE WHEN r.revenue_per_active_listing < 0 THEN '-' ELSE '' END || CASE WHEN floor(abs(r.revenue_per_active_listing)) = 0 THEN '' ELSE format('{:,}', CAST(floor(abs(r.revenue_per_active_listing)) AS BIGINT)) END || '.' || lpad(CAST(CAST(round((abs(r.revenue_per_active_listing) - floor(abs(r.revenue_per_active_listing))) * 100) AS INTEGER) AS VARCHAR), 2, '0') END AS revenue_per_active_listing,
  g.median_age_persons
FROM lga_revenue r
JOIN silver_lga_codes c ON r.lga_code = c.lga_code
JOIN silver_census_g02 g ON r.lga_code = g.lga_code
