SELECT * FROM listing_snapshot
