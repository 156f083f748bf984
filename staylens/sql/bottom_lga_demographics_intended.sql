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
, picked AS (
  SELECT lga_code, revenue_per_active_listing
  FROM lga_revenue
  WHERE revenue_per_active_listing IS NOT NULL
  ORDER BY revenue_per_active_listing ASC, lga_code ASC
  LIMIT 3
)
SELECT d.lga_code, d.age_0_4_total, d.age_5_14_total, d.age_15_19_total, d.age_20_24_total,
  d.age_25_34_total, d.age_35_44_total, d.age_45_54_total, d.age_55_64_total, d.age_65_74_total,
  d.age_75_84_total, d.age_85_over_total, d.average_household_size, d.median_age_persons,
  d.median_tot_hhd_inc_weekly, CASE WHEN p.revenue_per_active_listing IS NULL THEN NULL WHEN abs(p.revenue_per_active_listing) >= 1000000 THEN '$###,###.##' ELSE '$' || CASE WHEN p.revenue_per_active_listing < 0 THEN '-' ELSE '' END || CASE WHEN floor(abs(p.revenue_per_active_listing)) = 0 THEN '' ELSE format('{:,}', CAST(floor(abs(p.revenue_per_active_listing)) AS BIGINT)) END || '.' || lpad(CAST(CAST(round((abs(p.revenue_per_active_listing) - floor(abs(p.revenue_per_active_listing))) * 100) AS INTEGER) AS VARCHAR), 2, '0') END AS revenue_per_active_listing
FROM census_profile d
JOIN picked p ON d.lga_code = p.lga_code
