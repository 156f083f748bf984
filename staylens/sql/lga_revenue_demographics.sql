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
SELECT r.lga_code, c.lga_name, r.estimated_revenue, r.active_listings, r.revenue_per_active_listing,
  g1.tot_p_p, g2.median_age_persons, g2.median_tot_hhd_inc_weekly, g2.average_household_size,
  CAST(g2.median_mortgage_repay_monthly AS BIGINT) * 12 AS annual_median_mortgage_repay
FROM lga_revenue r
JOIN silver_census_g01 g1 ON r.lga_code = g1.lga_code
JOIN silver_census_g02 g2 ON r.lga_code = g2.lga_code
LEFT JOIN silver_lga_codes c ON r.lga_code = c.lga_code
