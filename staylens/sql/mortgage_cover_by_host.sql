, placed AS (
  SELECT stay.host_id, stay.listing_id, place.listing_neighbourhood, area.lga_code,
    CASE WHEN stay.has_availability THEN (30 - stay.availability_30) * stay.price END AS earned,
    count(*) OVER (
      PARTITION BY stay.host_id, stay.listing_id, area.lga_code, place.listing_neighbourhood
    ) AS combinations
  FROM listing_snapshot place
  JOIN silver_facts stay USING (listing_id)
  JOIN silver_lga_suburbs suburb ON lower(suburb.suburb_name) = lower(place.listing_neighbourhood)
  JOIN silver_lga_codes area ON lower(area.lga_name) = lower(suburb.lga_name)
), compared AS (
  SELECT *, 12 * CAST(median_mortgage_repay_monthly AS BIGINT) AS repayment
  FROM placed JOIN silver_census_g02 USING (lga_code)
  WHERE combinations = 1
)
SELECT host_id, listing_id, listing_neighbourhood,
  CAST(earned AS DECIMAL(38,2)) AS estimated_revenue_12m,
  repayment AS annual_median_mortgage_repay,
  if(coalesce(earned >= repayment, false), 'Yes', 'No') AS can_cover_mortgage
FROM compared
