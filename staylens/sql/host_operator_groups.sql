-- Walks from host to host over shared listings. The outermost WITH isn't recursive, so the walk is nested.
SELECT host_id, group_id, group_hosts, group_listings
FROM (
  WITH RECURSIVE owners AS (
    SELECT DISTINCT listing_id, host_id FROM silver_facts WHERE host_id IS NOT NULL
  ), links AS (
    SELECT DISTINCT a.host_id, b.host_id AS other FROM owners a JOIN owners b USING (listing_id)
  ), reached AS (
    SELECT host_id, other FROM links
    UNION
    SELECT r.host_id, l.other FROM reached r JOIN links l ON l.host_id = r.other
  ), members AS (
    SELECT host_id, min(other) AS group_id, count(*) AS group_hosts FROM reached GROUP BY host_id
  ), sizes AS (
    SELECT group_id, count(DISTINCT listing_id) AS group_listings
    FROM owners JOIN members USING (host_id) GROUP BY group_id
  )
  SELECT * FROM members JOIN sizes USING (group_id)
)
