SELECT
  g.lga_code, c.lga_name, g.median_mortgage_repay_monthly,
  CAST(g.median_mortgage_repay_monthly AS BIGINT) * 12 AS annual_median_mortgage_repay
FROM silver_census_g02 g
LEFT JOIN silver_lga_codes c ON g.lga_code = c.lga_code
