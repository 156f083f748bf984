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
, best AS (
  SELECT g.* FROM groups g
  WHERE g.listing_neighbourhood IS NOT NULL
    AND g.total_stays = (SELECT max(total_stays) FROM groups x WHERE x.listing_neighbourhood = g.listing_neighbourhood)
)
SELECT b.listing_neighbourhood, b.property_type, b.room_type, b.accommodates, b.total_stays,
  n.revenue_per_active_listing
FROM best b JOIN neighbourhood_revenue n ON b.listing_neighbourhood = n.listing_neighbourhood
