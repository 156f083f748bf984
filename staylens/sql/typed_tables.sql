-- Reference SQL (DuckDB) for the typed tables, the listing history and the
-- area lookup, as common table expressions shared by the per-query files.
-- Written from the same rules as the Spark code but independently of it: the
-- reports below use the plain joins, so they also check the weighted plans.
typed_rows AS (
  SELECT
    listing_id,
    scrape_id,
    CASE WHEN regexp_matches(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(scraped_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END AS scraped_date,
    host_id,
    NULLIF(host_name, '') AS host_name,
    CASE WHEN regexp_matches(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(host_since, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END AS host_since,
    CASE WHEN lower(regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g')) IN ('t', 'true') THEN true WHEN lower(regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g')) IN ('f', 'false') THEN false END AS host_is_superhost,
    NULLIF(host_neighbourhood, '') AS host_neighbourhood,
    NULLIF(listing_neighbourhood, '') AS listing_neighbourhood,
    NULLIF(property_type, '') AS property_type,
    NULLIF(room_type, '') AS room_type,
    CASE WHEN regexp_matches(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') THEN TRY_CAST(regexp_extract(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS accommodates,
    TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) AS price,
    CASE WHEN lower(regexp_replace(has_availability, '^\s+|\s+$', '', 'g')) IN ('t', 'true') THEN true WHEN lower(regexp_replace(has_availability, '^\s+|\s+$', '', 'g')) IN ('f', 'false') THEN false END AS has_availability,
    CASE WHEN regexp_matches(regexp_replace(availability_30, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') THEN TRY_CAST(regexp_extract(regexp_replace(availability_30, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS availability_30,
    CASE WHEN regexp_matches(regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$') THEN TRY_CAST(regexp_extract(regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS number_of_reviews,
    TRY_CAST(regexp_replace(review_scores_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS review_scores_rating,
    TRY_CAST(regexp_replace(review_scores_accuracy, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS review_scores_accuracy,
    TRY_CAST(regexp_replace(review_scores_cleanliness, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS review_scores_cleanliness,
    TRY_CAST(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS review_scores_checkin,
    TRY_CAST(regexp_replace(review_scores_communication, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS review_scores_communication,
    TRY_CAST(regexp_replace(review_scores_value, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS review_scores_value,
    source_file,
    delivered_at,
    scraped_date AS scraped_date_text,
    availability_30 AS availability_30_text
  FROM listing_scrapes
),
ranked_rows AS (
  SELECT
    *,
    CASE WHEN scraped_date IS NOT NULL THEN row_number() OVER (
      PARTITION BY listing_id, scraped_date
      ORDER BY scrape_id DESC NULLS LAST, delivered_at DESC NULLS LAST, source_file DESC NULLS LAST,
        host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST, listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST, accommodates DESC NULLS LAST, price DESC NULLS LAST, has_availability DESC NULLS LAST, availability_30 DESC NULLS LAST, number_of_reviews DESC NULLS LAST, review_scores_rating DESC NULLS LAST, review_scores_accuracy DESC NULLS LAST, review_scores_cleanliness DESC NULLS LAST, review_scores_checkin DESC NULLS LAST, review_scores_communication DESC NULLS LAST, review_scores_value DESC NULLS LAST, scraped_date_text DESC NULLS LAST
    ) END AS scrape_rank,
    CASE WHEN scraped_date IS NOT NULL THEN max(scrape_id) OVER (
      PARTITION BY listing_id, scraped_date
    ) END AS top_scrape_id
  FROM typed_rows
),
silver_facts AS (
  SELECT listing_id, scrape_id, scraped_date, host_id, host_name, host_since, host_is_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price, has_availability, availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value, source_file, delivered_at
  FROM ranked_rows
  WHERE scrape_rank = 1
),
version_starts AS (
  SELECT listing_id, scraped_date, host_id, listing_neighbourhood, property_type, room_type
  FROM (
    SELECT
      *,
      row_number() OVER w AS n,
      lag(host_id) OVER w AS p_host,
      lag(listing_neighbourhood) OVER w AS p_nb,
      lag(property_type) OVER w AS p_pt,
      lag(room_type) OVER w AS p_rt
    FROM silver_facts
    WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_date)
  )
  WHERE n = 1
     OR host_id IS DISTINCT FROM p_host
     OR listing_neighbourhood IS DISTINCT FROM p_nb
     OR property_type IS DISTINCT FROM p_pt
     OR room_type IS DISTINCT FROM p_rt
),
listing_snapshot AS (
  SELECT
    listing_id, host_id, listing_neighbourhood, property_type, room_type,
    scraped_date AS valid_from,
    lead(scraped_date) OVER (PARTITION BY listing_id ORDER BY scraped_date) AS valid_to
  FROM version_starts
),
silver_lga_codes AS (
  SELECT CAST(lga_code AS BIGINT) AS lga_code, regexp_replace(lga_name, '^\s+|\s+$', '', 'g') AS lga_name
  FROM lga_codes
),
silver_lga_suburbs AS (
  SELECT DISTINCT lga_name, suburb_name
  FROM (
    SELECT regexp_replace(lga_name, '^\s+|\s+$', '', 'g') AS lga_name, regexp_replace(suburb_name, '^\s+|\s+$', '', 'g') AS suburb_name
    FROM lga_suburbs
  )
  WHERE lga_name <> '' AND suburb_name <> ''
),
silver_census_g02 AS (
  SELECT
    CASE WHEN regexp_matches(lga_code_2016, '^LGA\d+$') THEN TRY_CAST(substr(lga_code_2016, 4) AS BIGINT) END AS lga_code,
    CAST(median_age_persons AS INTEGER) AS median_age_persons,
    CAST(median_mortgage_repay_monthly AS INTEGER) AS median_mortgage_repay_monthly,
    CAST(median_tot_prsnl_inc_weekly AS INTEGER) AS median_tot_prsnl_inc_weekly,
    CAST(median_rent_weekly AS INTEGER) AS median_rent_weekly,
    CAST(median_tot_fam_inc_weekly AS INTEGER) AS median_tot_fam_inc_weekly,
    CAST(average_num_psns_per_bedroom AS DECIMAL(4,1)) AS average_num_psns_per_bedroom,
    CAST(median_tot_hhd_inc_weekly AS INTEGER) AS median_tot_hhd_inc_weekly,
    CAST(average_household_size AS DECIMAL(4,1)) AS average_household_size
  FROM census_g02
),
silver_census_g01 AS (
  SELECT
    CASE WHEN regexp_matches(lga_code_2016, '^LGA\d+$') THEN TRY_CAST(substr(lga_code_2016, 4) AS BIGINT) END AS lga_code,
    CAST(tot_p_m AS INTEGER) AS tot_p_m,
    CAST(tot_p_f AS INTEGER) AS tot_p_f,
    CAST(tot_p_p AS INTEGER) AS tot_p_p,
    CAST(age_0_4_yr_m AS INTEGER) AS age_0_4_yr_m,
    CAST(age_0_4_yr_f AS INTEGER) AS age_0_4_yr_f,
    CAST(age_0_4_yr_p AS INTEGER) AS age_0_4_total,
    CAST(age_5_14_yr_m AS INTEGER) AS age_5_14_yr_m,
    CAST(age_5_14_yr_f AS INTEGER) AS age_5_14_yr_f,
    CAST(age_5_14_yr_p AS INTEGER) AS age_5_14_total,
    CAST(age_15_19_yr_m AS INTEGER) AS age_15_19_yr_m,
    CAST(age_15_19_yr_f AS INTEGER) AS age_15_19_yr_f,
    CAST(age_15_19_yr_p AS INTEGER) AS age_15_19_total,
    CAST(age_20_24_yr_m AS INTEGER) AS age_20_24_yr_m,
    CAST(age_20_24_yr_f AS INTEGER) AS age_20_24_yr_f,
    CAST(age_20_24_yr_p AS INTEGER) AS age_20_24_total,
    CAST(age_25_34_yr_m AS INTEGER) AS age_25_34_yr_m,
    CAST(age_25_34_yr_f AS INTEGER) AS age_25_34_yr_f,
    CAST(age_25_34_yr_p AS INTEGER) AS age_25_34_total,
    CAST(age_35_44_yr_m AS INTEGER) AS age_35_44_yr_m,
    CAST(age_35_44_yr_f AS INTEGER) AS age_35_44_yr_f,
    CAST(age_35_44_yr_p AS INTEGER) AS age_35_44_total,
    CAST(age_45_54_yr_m AS INTEGER) AS age_45_54_yr_m,
    CAST(age_45_54_yr_f AS INTEGER) AS age_45_54_yr_f,
    CAST(age_45_54_yr_p AS INTEGER) AS age_45_54_total,
    CAST(age_55_64_yr_m AS INTEGER) AS age_55_64_yr_m,
    CAST(age_55_64_yr_f AS INTEGER) AS age_55_64_yr_f,
    CAST(age_55_64_yr_p AS INTEGER) AS age_55_64_total,
    CAST(age_65_74_yr_m AS INTEGER) AS age_65_74_yr_m,
    CAST(age_65_74_yr_f AS INTEGER) AS age_65_74_yr_f,
    CAST(age_65_74_yr_p AS INTEGER) AS age_65_74_total,
    CAST(age_75_84_yr_m AS INTEGER) AS age_75_84_yr_m,
    CAST(age_75_84_yr_f AS INTEGER) AS age_75_84_yr_f,
    CAST(age_75_84_yr_p AS INTEGER) AS age_75_84_total,
    CAST(age_85ov_m AS INTEGER) AS age_85ov_m,
    CAST(age_85ov_f AS INTEGER) AS age_85ov_f,
    CAST(age_85ov_p AS INTEGER) AS age_85_over_total,
    CAST(counted_census_night_home_m AS INTEGER) AS counted_census_night_home_m,
    CAST(counted_census_night_home_f AS INTEGER) AS counted_census_night_home_f,
    CAST(counted_census_night_home_p AS INTEGER) AS counted_census_night_home_p,
    CAST(count_census_nt_ewhere_aust_m AS INTEGER) AS count_census_nt_ewhere_aust_m,
    CAST(count_census_nt_ewhere_aust_f AS INTEGER) AS count_census_nt_ewhere_aust_f,
    CAST(count_census_nt_ewhere_aust_p AS INTEGER) AS count_census_nt_ewhere_aust_p,
    CAST(indigenous_psns_aboriginal_m AS INTEGER) AS indigenous_psns_aboriginal_m,
    CAST(indigenous_psns_aboriginal_f AS INTEGER) AS indigenous_psns_aboriginal_f,
    CAST(indigenous_psns_aboriginal_p AS INTEGER) AS indigenous_psns_aboriginal_p,
    CAST(indig_psns_torres_strait_is_m AS INTEGER) AS indig_psns_torres_strait_is_m,
    CAST(indig_psns_torres_strait_is_f AS INTEGER) AS indig_psns_torres_strait_is_f,
    CAST(indig_psns_torres_strait_is_p AS INTEGER) AS indig_psns_torres_strait_is_p,
    CAST(indig_bth_abor_torres_st_is_m AS INTEGER) AS indig_bth_abor_torres_st_is_m,
    CAST(indig_bth_abor_torres_st_is_f AS INTEGER) AS indig_bth_abor_torres_st_is_f,
    CAST(indig_bth_abor_torres_st_is_p AS INTEGER) AS indig_bth_abor_torres_st_is_p,
    CAST(indigenous_p_tot_m AS INTEGER) AS indigenous_p_tot_m,
    CAST(indigenous_p_tot_f AS INTEGER) AS indigenous_p_tot_f,
    CAST(indigenous_p_tot_p AS INTEGER) AS indigenous_p_tot_p,
    CAST(birthplace_australia_m AS INTEGER) AS birthplace_australia_m,
    CAST(birthplace_australia_f AS INTEGER) AS birthplace_australia_f,
    CAST(birthplace_australia_p AS INTEGER) AS birthplace_australia_p,
    CAST(birthplace_elsewhere_m AS INTEGER) AS birthplace_elsewhere_m,
    CAST(birthplace_elsewhere_f AS INTEGER) AS birthplace_elsewhere_f,
    CAST(birthplace_elsewhere_p AS INTEGER) AS birthplace_elsewhere_p,
    CAST(lang_spoken_home_eng_only_m AS INTEGER) AS lang_spoken_home_eng_only_m,
    CAST(lang_spoken_home_eng_only_f AS INTEGER) AS lang_spoken_home_eng_only_f,
    CAST(lang_spoken_home_eng_only_p AS INTEGER) AS lang_spoken_home_eng_only_p,
    CAST(lang_spoken_home_oth_lang_m AS INTEGER) AS lang_spoken_home_oth_lang_m,
    CAST(lang_spoken_home_oth_lang_f AS INTEGER) AS lang_spoken_home_oth_lang_f,
    CAST(lang_spoken_home_oth_lang_p AS INTEGER) AS lang_spoken_home_oth_lang_p,
    CAST(australian_citizen_m AS INTEGER) AS australian_citizen_m,
    CAST(australian_citizen_f AS INTEGER) AS australian_citizen_f,
    CAST(australian_citizen_p AS INTEGER) AS australian_citizen_p,
    CAST(age_psns_att_educ_inst_0_4_m AS INTEGER) AS age_psns_att_educ_inst_0_4_m,
    CAST(age_psns_att_educ_inst_0_4_f AS INTEGER) AS age_psns_att_educ_inst_0_4_f,
    CAST(age_psns_att_educ_inst_0_4_p AS INTEGER) AS age_psns_att_educ_inst_0_4_p,
    CAST(age_psns_att_educ_inst_5_14_m AS INTEGER) AS age_psns_att_educ_inst_5_14_m,
    CAST(age_psns_att_educ_inst_5_14_f AS INTEGER) AS age_psns_att_educ_inst_5_14_f,
    CAST(age_psns_att_educ_inst_5_14_p AS INTEGER) AS age_psns_att_educ_inst_5_14_p,
    CAST(age_psns_att_edu_inst_15_19_m AS INTEGER) AS age_psns_att_edu_inst_15_19_m,
    CAST(age_psns_att_edu_inst_15_19_f AS INTEGER) AS age_psns_att_edu_inst_15_19_f,
    CAST(age_psns_att_edu_inst_15_19_p AS INTEGER) AS age_psns_att_edu_inst_15_19_p,
    CAST(age_psns_att_edu_inst_20_24_m AS INTEGER) AS age_psns_att_edu_inst_20_24_m,
    CAST(age_psns_att_edu_inst_20_24_f AS INTEGER) AS age_psns_att_edu_inst_20_24_f,
    CAST(age_psns_att_edu_inst_20_24_p AS INTEGER) AS age_psns_att_edu_inst_20_24_p,
    CAST(age_psns_att_edu_inst_25_ov_m AS INTEGER) AS age_psns_att_edu_inst_25_ov_m,
    CAST(age_psns_att_edu_inst_25_ov_f AS INTEGER) AS age_psns_att_edu_inst_25_ov_f,
    CAST(age_psns_att_edu_inst_25_ov_p AS INTEGER) AS age_psns_att_edu_inst_25_ov_p,
    CAST(high_yr_schl_comp_yr_12_eq_m AS INTEGER) AS high_yr_schl_comp_yr_12_eq_m,
    CAST(high_yr_schl_comp_yr_12_eq_f AS INTEGER) AS high_yr_schl_comp_yr_12_eq_f,
    CAST(high_yr_schl_comp_yr_12_eq_p AS INTEGER) AS high_yr_schl_comp_yr_12_eq_p,
    CAST(high_yr_schl_comp_yr_11_eq_m AS INTEGER) AS high_yr_schl_comp_yr_11_eq_m,
    CAST(high_yr_schl_comp_yr_11_eq_f AS INTEGER) AS high_yr_schl_comp_yr_11_eq_f,
    CAST(high_yr_schl_comp_yr_11_eq_p AS INTEGER) AS high_yr_schl_comp_yr_11_eq_p,
    CAST(high_yr_schl_comp_yr_10_eq_m AS INTEGER) AS high_yr_schl_comp_yr_10_eq_m,
    CAST(high_yr_schl_comp_yr_10_eq_f AS INTEGER) AS high_yr_schl_comp_yr_10_eq_f,
    CAST(high_yr_schl_comp_yr_10_eq_p AS INTEGER) AS high_yr_schl_comp_yr_10_eq_p,
    CAST(high_yr_schl_comp_yr_9_eq_m AS INTEGER) AS high_yr_schl_comp_yr_9_eq_m,
    CAST(high_yr_schl_comp_yr_9_eq_f AS INTEGER) AS high_yr_schl_comp_yr_9_eq_f,
    CAST(high_yr_schl_comp_yr_9_eq_p AS INTEGER) AS high_yr_schl_comp_yr_9_eq_p,
    CAST(high_yr_schl_comp_yr_8_belw_m AS INTEGER) AS high_yr_schl_comp_yr_8_belw_m,
    CAST(high_yr_schl_comp_yr_8_belw_f AS INTEGER) AS high_yr_schl_comp_yr_8_belw_f,
    CAST(high_yr_schl_comp_yr_8_belw_p AS INTEGER) AS high_yr_schl_comp_yr_8_belw_p,
    CAST(high_yr_schl_comp_d_n_g_sch_m AS INTEGER) AS high_yr_schl_comp_d_n_g_sch_m,
    CAST(high_yr_schl_comp_d_n_g_sch_f AS INTEGER) AS high_yr_schl_comp_d_n_g_sch_f,
    CAST(high_yr_schl_comp_d_n_g_sch_p AS INTEGER) AS high_yr_schl_comp_d_n_g_sch_p,
    CAST(count_psns_occ_priv_dwgs_m AS INTEGER) AS count_psns_occ_priv_dwgs_m,
    CAST(count_psns_occ_priv_dwgs_f AS INTEGER) AS count_psns_occ_priv_dwgs_f,
    CAST(count_psns_occ_priv_dwgs_p AS INTEGER) AS count_psns_occ_priv_dwgs_p,
    CAST(count_persons_other_dwgs_m AS INTEGER) AS count_persons_other_dwgs_m,
    CAST(count_persons_other_dwgs_f AS INTEGER) AS count_persons_other_dwgs_f,
    CAST(count_persons_other_dwgs_p AS INTEGER) AS count_persons_other_dwgs_p
  FROM census_g01
),
census_profile AS (
  SELECT
    g01.lga_code,
    g01.age_0_4_total, g01.age_5_14_total, g01.age_15_19_total, g01.age_20_24_total,
    g01.age_25_34_total, g01.age_35_44_total, g01.age_45_54_total, g01.age_55_64_total,
    g01.age_65_74_total, g01.age_75_84_total, g01.age_85_over_total,
    g02.average_household_size, g02.median_age_persons, g02.median_tot_hhd_inc_weekly
  FROM silver_census_g01 g01
  JOIN silver_census_g02 g02 ON g01.lga_code = g02.lga_code
),
-- Distinct area codes each lower-cased suburb name resolves to.
area_of_suburb AS (
  SELECT DISTINCT lower(s.suburb_name) AS suburb_key, c.lga_code
  FROM silver_lga_suburbs s
  JOIN silver_lga_codes c ON lower(s.lga_name) = lower(c.lga_name)
),
-- Each typed scrape once per distinct area of its own neighbourhood.
area_facts AS (
  SELECT f.*, a.lga_code
  FROM silver_facts f
  JOIN area_of_suburb a ON lower(f.listing_neighbourhood) = a.suburb_key
)
