, with_previous AS (
  SELECT
    listing_id, valid_from,
    lag(valid_from) OVER w AS prev_from,
    CAST(host_id AS VARCHAR) AS new_host, CAST(lag(host_id) OVER w AS VARCHAR) AS old_host,
    listing_neighbourhood AS new_nb, lag(listing_neighbourhood) OVER w AS old_nb,
    property_type AS new_pt, lag(property_type) OVER w AS old_pt,
    room_type AS new_rt, lag(room_type) OVER w AS old_rt
  FROM listing_snapshot
  WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from)
)
SELECT listing_id, valid_from AS changed_on, 'host_id' AS column_name, old_host AS old_value, new_host AS new_value
FROM with_previous WHERE prev_from IS NOT NULL AND new_host IS DISTINCT FROM old_host
UNION ALL
SELECT listing_id, valid_from, 'listing_neighbourhood', old_nb, new_nb
FROM with_previous WHERE prev_from IS NOT NULL AND new_nb IS DISTINCT FROM old_nb
UNION ALL
SELECT listing_id, valid_from, 'property_type', old_pt, new_pt
FROM with_previous WHERE prev_from IS NOT NULL AND new_pt IS DISTINCT FROM old_pt
UNION ALL
SELECT listing_id, valid_from, 'room_type', old_rt, new_rt
FROM with_previous WHERE prev_from IS NOT NULL AND new_rt IS DISTINCT FROM old_rt
