, listing_areas AS (
  SELECT DISTINCT place.listing_id, area.lga_code
  FROM listing_snapshot place, silver_lga_suburbs suburb, silver_lga_codes area
  WHERE lower(suburb.suburb_name) = lower(place.listing_neighbourhood)
    AND lower(area.lga_name) = lower(suburb.lga_name)
), owned AS (
  SELECT DISTINCT host_id, listing_id, lga_code FROM silver_facts JOIN listing_areas USING (listing_id)
), hosts AS (
  SELECT host_id, count(*) AS listings, min(lga_code) < max(lga_code) AS spread FROM owned GROUP BY host_id
)
SELECT
  if(spread, 'multiple lgas', 'same lga') AS lga_distribution,
  count(host_id) AS host_count,
  CAST(sum(listings) AS BIGINT) AS total_listings
FROM hosts
GROUP BY spread
