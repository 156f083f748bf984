, codes AS (
  SELECT lga_code FROM silver_lga_codes WHERE lga_code IS NOT NULL
  UNION SELECT lga_code FROM silver_census_g01 WHERE lga_code IS NOT NULL
  UNION SELECT lga_code FROM silver_census_g02 WHERE lga_code IS NOT NULL
), flags AS (
  SELECT
    k.lga_code,
    k.lga_code IN (SELECT lga_code FROM silver_lga_codes WHERE lga_code IS NOT NULL) AS in_codes,
    k.lga_code IN (SELECT lga_code FROM silver_census_g01 WHERE lga_code IS NOT NULL) AS in_g01,
    k.lga_code IN (SELECT lga_code FROM silver_census_g02 WHERE lga_code IS NOT NULL) AS in_g02
  FROM codes k
)
SELECT * FROM flags WHERE NOT (in_codes AND in_g01 AND in_g02)
