, usual AS (
  SELECT listing_id, CAST(median(CAST(price AS DOUBLE)) AS DECIMAL(13, 3)) AS usual_price
  FROM silver_facts
  WHERE price IS NOT NULL
  GROUP BY listing_id
  HAVING count(*) >= 3
)
SELECT
  listing_id,
  scraped_date,
  price,
  usual_price,
  CAST(CASE WHEN has_availability THEN (30 - availability_30) * price END AS DECIMAL(38, 2)) AS estimated_revenue
FROM silver_facts
JOIN usual USING (listing_id)
WHERE usual_price > 0 AND price > 5 * usual_price
