, nb AS (
  SELECT listing_neighbourhood, CAST(sum(CASE WHEN has_availability THEN (30 - availability_30) * price END) AS DECIMAL(38,2)) AS estimated_revenue,
    count(CASE WHEN has_availability THEN 1 END) AS active_listings,
    CAST(sum(30 - availability_30) AS BIGINT) AS total_stays FROM silver_facts GROUP BY listing_neighbourhood
), neighbourhood_revenue AS (
  SELECT listing_neighbourhood, CASE WHEN active_listings > 0 AND estimated_revenue IS NOT NULL THEN CAST(CAST(sign(estimated_revenue) * ((2 * abs(CAST(estimated_revenue * 100 AS HUGEINT)) + active_listings) // (2 * active_listings)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_per_active_listing FROM nb
), groups AS (
  SELECT listing_neighbourhood, property_type, room_type, accommodates,
    CAST(sum(30 - availability_30) AS BIGINT) AS total_stays
  FROM silver_facts GROUP BY ALL
)
, top5 AS (
  SELECT listing_neighbourhood, revenue_per_active_listing FROM neighbourhood_revenue
  WHERE listing_neighbourhood IS NOT NULL AND revenue_per_active_listing IS NOT NULL
  ORDER BY revenue_per_active_listing DESC, listing_neighbourhood ASC
  LIMIT 5
), best AS (
  SELECT g.* FROM groups g
  JOIN top5 t ON g.listing_neighbourhood = t.listing_neighbourhood
  WHERE g.total_stays = (SELECT max(total_stays) FROM groups x WHERE x.listing_neighbourhood = g.listing_neighbourhood)
)
SELECT b.listing_neighbourhood, b.property_type, b.room_type, b.accommodates, b.total_stays,
  CASE WHEN t.revenue_per_active_listing IS NULL THEN NULL WHEN abs(t.revenue_per_active_listing) >= 1000000 THEN '$###,###.##' ELSE '$' || CASE WHEN t.revenue_per_active_listing < 0 THEN '-' ELSE '' END || CASE WHEN floor(abs(t.revenue_per_active_listing)) = 0 THEN '' ELSE format('{:,}', CAST(floor(abs(t.revenue_per_active_listing)) AS BIGINT)) END || '.' || lpad(CAST(CAST(round((abs(t.revenue_per_active_listing) - floor(abs(t.revenue_per_active_listing))) * 100) AS INTEGER) AS VARCHAR), 2, '0') END AS revenue_per_active_listing
FROM best b JOIN top5 t ON b.listing_neighbourhood = t.listing_neighbourhood
ORDER BY b.listing_neighbourhood
