SELECT 'scraped_date' AS column_name,
  count(CASE WHEN (scraped_date IS NOT NULL AND regexp_replace(scraped_date, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(scraped_date, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce((regexp_matches(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') AND try_strptime(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') IS NOT NULL) OR (regexp_matches(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND try_strptime(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') IS NOT NULL), false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(scraped_date, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN scraped_date IS NULL OR regexp_replace(scraped_date, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (scraped_date IS NOT NULL AND regexp_replace(scraped_date, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(scraped_date, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce((regexp_matches(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') AND try_strptime(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') IS NOT NULL) OR (regexp_matches(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND try_strptime(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') IS NOT NULL), false)) THEN scraped_date END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'host_since' AS column_name,
  count(CASE WHEN (host_since IS NOT NULL AND regexp_replace(host_since, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(host_since, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce((regexp_matches(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') AND try_strptime(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') IS NOT NULL) OR (regexp_matches(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND try_strptime(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') IS NOT NULL), false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(host_since, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN host_since IS NULL OR regexp_replace(host_since, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (host_since IS NOT NULL AND regexp_replace(host_since, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(host_since, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce((regexp_matches(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') AND try_strptime(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') IS NOT NULL) OR (regexp_matches(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND try_strptime(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') IS NOT NULL), false)) THEN host_since END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'host_is_superhost' AS column_name,
  count(CASE WHEN (host_is_superhost IS NOT NULL AND regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(lower(regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g')) IN ('t', 'true', 'f', 'false'), false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN host_is_superhost IS NULL OR regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (host_is_superhost IS NOT NULL AND regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(lower(regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g')) IN ('t', 'true', 'f', 'false'), false)) THEN host_is_superhost END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'accommodates' AS column_name,
  count(CASE WHEN (accommodates IS NOT NULL AND regexp_replace(accommodates, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(accommodates, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(regexp_matches(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') AND TRY_CAST(regexp_extract(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(accommodates, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN accommodates IS NULL OR regexp_replace(accommodates, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (accommodates IS NOT NULL AND regexp_replace(accommodates, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(accommodates, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(regexp_matches(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') AND TRY_CAST(regexp_extract(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) IS NOT NULL, false)) THEN accommodates END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'price' AS column_name,
  count(CASE WHEN (price IS NOT NULL AND regexp_replace(price, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(price, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(price, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN price IS NULL OR regexp_replace(price, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (price IS NOT NULL AND regexp_replace(price, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(price, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL, false)) THEN price END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'has_availability' AS column_name,
  count(CASE WHEN (has_availability IS NOT NULL AND regexp_replace(has_availability, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(has_availability, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(lower(regexp_replace(has_availability, '^\s+|\s+$', '', 'g')) IN ('t', 'true', 'f', 'false'), false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(has_availability, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN has_availability IS NULL OR regexp_replace(has_availability, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (has_availability IS NOT NULL AND regexp_replace(has_availability, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(has_availability, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(lower(regexp_replace(has_availability, '^\s+|\s+$', '', 'g')) IN ('t', 'true', 'f', 'false'), false)) THEN has_availability END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'availability_30' AS column_name,
  count(CASE WHEN (availability_30 IS NOT NULL AND regexp_replace(availability_30, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(availability_30, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(regexp_matches(regexp_replace(availability_30, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') AND TRY_CAST(regexp_extract(regexp_replace(availability_30, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(availability_30, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN availability_30 IS NULL OR regexp_replace(availability_30, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (availability_30 IS NOT NULL AND regexp_replace(availability_30, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(availability_30, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(regexp_matches(regexp_replace(availability_30, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') AND TRY_CAST(regexp_extract(regexp_replace(availability_30, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) IS NOT NULL, false)) THEN availability_30 END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'number_of_reviews' AS column_name,
  count(CASE WHEN (number_of_reviews IS NOT NULL AND regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(regexp_matches(regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') AND TRY_CAST(regexp_extract(regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN number_of_reviews IS NULL OR regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (number_of_reviews IS NOT NULL AND regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(regexp_matches(regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') AND TRY_CAST(regexp_extract(regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) IS NOT NULL, false)) THEN number_of_reviews END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'review_scores_rating' AS column_name,
  count(CASE WHEN (review_scores_rating IS NOT NULL AND regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN review_scores_rating IS NULL OR regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (review_scores_rating IS NOT NULL AND regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN review_scores_rating END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'review_scores_accuracy' AS column_name,
  count(CASE WHEN (review_scores_accuracy IS NOT NULL AND regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN review_scores_accuracy IS NULL OR regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (review_scores_accuracy IS NOT NULL AND regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN review_scores_accuracy END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'review_scores_cleanliness' AS column_name,
  count(CASE WHEN (review_scores_cleanliness IS NOT NULL AND regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN review_scores_cleanliness IS NULL OR regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (review_scores_cleanliness IS NOT NULL AND regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN review_scores_cleanliness END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'review_scores_checkin' AS column_name,
  count(CASE WHEN (review_scores_checkin IS NOT NULL AND regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN review_scores_checkin IS NULL OR regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (review_scores_checkin IS NOT NULL AND regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN review_scores_checkin END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'review_scores_communication' AS column_name,
  count(CASE WHEN (review_scores_communication IS NOT NULL AND regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN review_scores_communication IS NULL OR regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (review_scores_communication IS NOT NULL AND regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN review_scores_communication END) AS example
FROM listing_scrapes
UNION ALL
SELECT 'review_scores_value' AS column_name,
  count(CASE WHEN (review_scores_value IS NOT NULL AND regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN 1 END) AS bad_cells,
  count(CASE WHEN regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') = 'NaN' THEN 1 END) AS nan_cells,
  count(CASE WHEN review_scores_value IS NULL OR regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS null_cells,
  min(CASE WHEN (review_scores_value IS NOT NULL AND regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') <> 'NaN' AND NOT coalesce(TRY_CAST(regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) IS NOT NULL, false)) THEN review_scores_value END) AS example
FROM listing_scrapes
