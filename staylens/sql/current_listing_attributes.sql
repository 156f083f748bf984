SELECT
  s.listing_id, s.host_id, s.listing_neighbourhood, s.property_type, s.room_type,
  s.valid_from, l.last_seen
FROM listing_snapshot s
JOIN (SELECT listing_id, max(scraped_date) AS last_seen FROM silver_facts GROUP BY listing_id) l
  ON s.listing_id = l.listing_id
WHERE s.valid_to IS NULL
