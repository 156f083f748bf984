SELECT listing_id, scraped_date, count(DISTINCT scrape_id) AS scrape_ids, max(scrape_id) AS kept_scrape_id,
  count(DISTINCT coalesce(availability_30_text, chr(0) || 'null')) > 1 AS availability_differs
FROM typed_rows
WHERE scraped_date IS NOT NULL
GROUP BY listing_id, scraped_date
HAVING count(DISTINCT scrape_id) >= 2
