, per_area AS (
  SELECT host_id, lga_code, count(DISTINCT listing_id) AS n
  FROM area_facts WHERE host_id IS NOT NULL GROUP BY host_id, lga_code
), spread AS (
  SELECT host_id, count(*) AS distinct_lgas, CAST(sum(n) AS BIGINT) AS total_listings,
    CASE WHEN count(*) = 1 THEN 'same lga' ELSE 'multiple lgas' END AS lga_distribution
  FROM per_area GROUP BY host_id
)
SELECT lga_distribution, count(*) AS host_count, CAST(sum(total_listings) AS BIGINT) AS total_listings
FROM spread GROUP BY lga_distribution
