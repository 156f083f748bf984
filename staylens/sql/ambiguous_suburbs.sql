, pairs AS (
  SELECT DISTINCT lower(suburb_name) AS suburb_key, lower(lga_name) AS lga_key FROM silver_lga_suburbs
)
SELECT suburb_key, count(*) AS lga_count, list_sort(list(lga_key)) AS lga_names
FROM pairs
GROUP BY suburb_key
HAVING count(*) >= 2
