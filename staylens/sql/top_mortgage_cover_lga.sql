, placed AS (
  SELECT stay.host_id, area.lga_code,
    CASE WHEN stay.has_availability THEN (30 - stay.availability_30) * stay.price END AS earned,
    count(*) OVER (PARTITION BY stay.host_id, stay.listing_id, area.lga_code) AS combinations
  FROM listing_snapshot place
  JOIN silver_facts stay USING (listing_id)
  JOIN silver_lga_suburbs suburb ON lower(suburb.suburb_name) = lower(place.listing_neighbourhood)
  JOIN silver_lga_codes area ON lower(area.lga_name) = lower(suburb.lga_name)
), areas AS (
  SELECT lga_code, count(host_id) AS hosts,
    count(*) FILTER (earned >= 12 * CAST(median_mortgage_repay_monthly AS BIGINT)) AS covered
  FROM placed JOIN silver_census_g02 USING (lga_code)
  WHERE combinations = 1
  GROUP BY lga_code
), shares AS (
  -- Hundredths of a percent, rounded half up.
  SELECT lga_code, CASE WHEN hosts > 0 THEN (20000 * covered + hosts) // (2 * hosts) END AS share FROM areas
)
SELECT lga_code, printf('%d.%02d%%', share // 100, share % 100) AS coverage_percentage
FROM shares
ORDER BY coverage_percentage DESC NULLS FIRST, lga_code
LIMIT 1
