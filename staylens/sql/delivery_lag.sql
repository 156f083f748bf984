SELECT source_file, delivered_at, count(*) AS rows, count(scraped_date) AS dated_rows,
  min(scraped_date) AS min_scraped_date, max(scraped_date) AS max_scraped_date,
  CAST(datediff('day', max(scraped_date), DATE '1970-01-01' + CAST(floor(epoch(delivered_at) / 86400) AS INTEGER)) AS INTEGER) AS lag_days
FROM typed_rows
GROUP BY source_file, delivered_at
