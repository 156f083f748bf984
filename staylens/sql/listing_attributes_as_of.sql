SELECT listing_id, host_id, listing_neighbourhood, property_type, room_type, valid_from, valid_to
FROM listing_snapshot
WHERE valid_from <= DATE '2021-01-01'
  AND (valid_to IS NULL OR DATE '2021-01-01' < valid_to)
