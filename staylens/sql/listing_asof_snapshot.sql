SELECT
  f.listing_id, f.scraped_date, f.scrape_id, s.valid_from,
  s.host_id, s.listing_neighbourhood, s.property_type, s.room_type
FROM silver_facts f
LEFT JOIN listing_snapshot s
  ON f.listing_id = s.listing_id
 AND s.valid_from <= f.scraped_date
 AND (s.valid_to IS NULL OR f.scraped_date < s.valid_to)
