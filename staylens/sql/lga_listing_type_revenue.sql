, m AS (
  SELECT lga_code, property_type, room_type, CAST(sum(CASE WHEN has_availability THEN (30 - availability_30) * price END) AS DECIMAL(38,2)) AS estimated_revenue,
    count(CASE WHEN has_availability THEN 1 END) AS active_listings,
    CAST(sum(30 - availability_30) AS BIGINT) AS total_stays
  FROM area_facts GROUP BY ALL
)
SELECT lga_code, property_type, room_type, active_listings, total_stays, estimated_revenue,
  CASE WHEN active_listings > 0 AND estimated_revenue IS NOT NULL THEN CAST(CAST(sign(estimated_revenue) * ((2 * abs(CAST(estimated_revenue * 100 AS HUGEINT)) + active_listings) // (2 * active_listings)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_per_active_listing
FROM m
