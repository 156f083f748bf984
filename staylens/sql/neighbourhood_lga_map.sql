, spellings AS (
  SELECT DISTINCT listing_neighbourhood FROM silver_facts WHERE listing_neighbourhood IS NOT NULL
)
SELECT s.listing_neighbourhood, a.lga_code, c.lga_name
FROM spellings s
LEFT JOIN area_of_suburb a ON lower(s.listing_neighbourhood) = a.suburb_key
LEFT JOIN silver_lga_codes c ON a.lga_code = c.lga_code
