, deliveries AS (
  SELECT source_file, delivered_at, count(*) AS rows FROM listing_scrapes GROUP BY ALL
), loaded AS (
  SELECT DISTINCT ON (file_name, delivered_at) file_name AS source_file, delivered_at, committed_at, archived_at
  FROM archived_files
), both_sides AS (
  SELECT coalesce(d.source_file, l.source_file) AS source_file, coalesce(d.delivered_at, l.delivered_at) AS delivered_at,
    coalesce(d.rows, 0) AS rows,
    CASE WHEN l.source_file IS NULL THEN 'pending' WHEN l.archived_at IS NULL THEN 'loaded_not_archived' ELSE 'loaded' END AS status,
    l.committed_at
  FROM deliveries d FULL JOIN loaded l ON d.source_file = l.source_file AND d.delivered_at = l.delivered_at
)
SELECT source_file, delivered_at, CAST(rows AS BIGINT) AS rows, status, committed_at,
  min(delivered_at) OVER (PARTITION BY source_file) < delivered_at AS redelivery
FROM both_sides
