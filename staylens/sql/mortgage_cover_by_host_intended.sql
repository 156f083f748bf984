, bounds AS (
  SELECT CAST(date_trunc('month', max(scraped_date)) - INTERVAL 11 MONTH AS DATE) AS start FROM silver_facts
), recent AS (
  SELECT f.* FROM silver_facts f, bounds b WHERE f.scraped_date >= b.start AND f.host_id IS NOT NULL
), single_hosts AS (
  SELECT host_id, min(listing_id) AS listing_id,
    CAST(sum(CASE WHEN has_availability THEN (30 - availability_30) * price END) AS DECIMAL(38,2)) AS estimated_revenue_12m,
    arg_max_null(listing_neighbourhood, scraped_date) AS listing_neighbourhood
  FROM recent GROUP BY host_id
  HAVING count(DISTINCT listing_id) = 1
), cover AS (
  SELECT h.host_id, h.listing_id, h.listing_neighbourhood, a.lga_code, h.estimated_revenue_12m,
    CAST(g.median_mortgage_repay_monthly AS BIGINT) * 12 AS annual_median_mortgage_repay,
    CASE WHEN h.estimated_revenue_12m >= CAST(g.median_mortgage_repay_monthly AS BIGINT) * 12 THEN 'Yes' ELSE 'No' END AS can_cover_mortgage
  FROM single_hosts h
  JOIN area_of_suburb a ON lower(h.listing_neighbourhood) = a.suburb_key
  JOIN silver_census_g02 g ON a.lga_code = g.lga_code
), per_area AS (
  SELECT lga_code, count(*) AS total_hosts, count(CASE WHEN can_cover_mortgage = 'Yes' THEN 1 END) AS hosts_covering
  FROM cover GROUP BY lga_code
)
SELECT * FROM cover
