, host_months AS (
  SELECT DISTINCT host_id, date_trunc('month', scraped_date)::DATE AS month
  FROM silver_facts WHERE host_id IS NOT NULL
), span AS (
  SELECT host_id, min(month) AS first_month, max(month) AS last_month FROM host_months GROUP BY host_id
), months AS (
  SELECT month, count(*) AS active_hosts FROM host_months GROUP BY month
)
SELECT
  m.month,
  m.active_hosts,
  CAST((SELECT count(*) FROM span s WHERE s.first_month = m.month) AS BIGINT) AS new_hosts,
  CASE WHEN m.month < (SELECT max(month) FROM host_months)
       THEN CAST((SELECT count(*) FROM span s WHERE s.last_month = m.month) AS BIGINT) END AS departed_hosts
FROM months m
