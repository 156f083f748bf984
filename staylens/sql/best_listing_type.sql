, credited AS (
  SELECT place.listing_neighbourhood AS name,
    CAST(100 * sum((30 - stay.availability_30) * stay.price) FILTER (stay.has_availability) AS HUGEINT) AS cents,
    count(*) FILTER (stay.has_availability) AS active
  FROM listing_snapshot place JOIN silver_facts stay USING (host_id)
  GROUP BY name
), best_five AS (
  -- Cents per active row, rounded half up.
  SELECT name,
    CASE WHEN active > 0 THEN sign(cents) * ((2 * abs(cents) + active) // (2 * active)) END AS ratio
  FROM credited
  ORDER BY ratio DESC NULLS FIRST, name NULLS LAST
  LIMIT 5
)
SELECT name AS listing_neighbourhood, place.property_type, place.room_type, stay.accommodates,
  CAST(sum(30 - stay.availability_30) AS BIGINT) AS total_stays,
  CASE
    WHEN abs(ratio) >= 100000000 THEN '$###,###.##'
    ELSE '$' || if(ratio < 0, '-', '') || ltrim(format('{:,}', CAST(abs(ratio) // 100 AS BIGINT)), '0')
      || printf('.%02d', CAST(abs(ratio) % 100 AS BIGINT))
  END AS revenue_per_active_listing
FROM best_five
JOIN listing_snapshot place ON place.listing_neighbourhood = name
JOIN silver_facts stay USING (listing_id)
GROUP BY name, ratio, place.property_type, place.room_type, stay.accommodates
QUALIFY rank() OVER (PARTITION BY name ORDER BY total_stays DESC NULLS FIRST) = 1
