"""Column lists of the delivered files and of the typed tables."""

from __future__ import annotations

# The 22 columns of a delivered listing file, in file order.
LISTING_COLUMNS = [
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]

# Columns of the listing files up to April 2020.
EARLIER_LISTING_COLUMNS = [
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
]

# Identity of a delivery: the file name and when it landed.
DELIVERY_COLUMNS = ["source_file", "delivered_at"]

# Raw listing table: the 22 columns as text plus the delivery identity.
RAW_LISTING_COLUMNS = LISTING_COLUMNS + DELIVERY_COLUMNS

# Free-text listing columns: kept as given, empty text becomes null.
LISTING_TEXT_COLUMNS = [
    "host_name",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
]

REVIEW_SCORE_COLUMNS = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]

# Listing columns that are parsed from text into a non-text type.
LISTING_PARSED_COLUMNS = {
    "scraped_date": "date",
    "host_since": "date",
    "host_is_superhost": "boolean",
    "accommodates": "int",
    "price": "decimal(12,2)",
    "has_availability": "boolean",
    "availability_30": "int",
    "number_of_reviews": "int",
    **{c: "decimal(5,2)" for c in REVIEW_SCORE_COLUMNS},
}

# Attributes whose changes the listing history records.
TRACKED_COLUMNS = ["host_id", "listing_neighbourhood", "property_type", "room_type"]

LGA_CODE_COLUMNS = ["lga_code", "lga_name"]
LGA_SUBURB_COLUMNS = ["lga_name", "suburb_name"]

CENSUS_G02_COLUMNS = [
    "lga_code_2016",
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "average_household_size",
]
CENSUS_G02_AVERAGES = ["average_num_psns_per_bedroom", "average_household_size"]

# The 36 census G01 stems; each has a male, female and persons column
# (suffixes _m, _f, _p). The switch from "educ" to "edu" is in the source.
CENSUS_G01_STEMS = [
    "tot_p",
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
    "counted_census_night_home",
    "count_census_nt_ewhere_aust",
    "indigenous_psns_aboriginal",
    "indig_psns_torres_strait_is",
    "indig_bth_abor_torres_st_is",
    "indigenous_p_tot",
    "birthplace_australia",
    "birthplace_elsewhere",
    "lang_spoken_home_eng_only",
    "lang_spoken_home_oth_lang",
    "australian_citizen",
    "age_psns_att_educ_inst_0_4",
    "age_psns_att_educ_inst_5_14",
    "age_psns_att_edu_inst_15_19",
    "age_psns_att_edu_inst_20_24",
    "age_psns_att_edu_inst_25_ov",
    "high_yr_schl_comp_yr_12_eq",
    "high_yr_schl_comp_yr_11_eq",
    "high_yr_schl_comp_yr_10_eq",
    "high_yr_schl_comp_yr_9_eq",
    "high_yr_schl_comp_yr_8_belw",
    "high_yr_schl_comp_d_n_g_sch",
    "count_psns_occ_priv_dwgs",
    "count_persons_other_dwgs",
]
CENSUS_G01_COLUMNS = ["lga_code_2016"] + [
    f"{stem}_{sex}" for stem in CENSUS_G01_STEMS for sex in ("m", "f", "p")
]

# Persons columns of the eleven age bands and the names the reports use.
AGE_BAND_TOTALS = {
    "age_0_4_yr_p": "age_0_4_total",
    "age_5_14_yr_p": "age_5_14_total",
    "age_15_19_yr_p": "age_15_19_total",
    "age_20_24_yr_p": "age_20_24_total",
    "age_25_34_yr_p": "age_25_34_total",
    "age_35_44_yr_p": "age_35_44_total",
    "age_45_54_yr_p": "age_45_54_total",
    "age_55_64_yr_p": "age_55_64_total",
    "age_65_74_yr_p": "age_65_74_total",
    "age_75_84_yr_p": "age_75_84_total",
    "age_85ov_p": "age_85_over_total",
}

# Columns of the census profile the demographic reports print.
CENSUS_PROFILE_COLUMNS = (
    ["lga_code"]
    + list(AGE_BAND_TOTALS.values())
    + ["average_household_size", "median_age_persons", "median_tot_hhd_inc_weekly"]
)

# Measures shared by the marts.
MART_MEASURES = [
    "distinct_listings",
    "distinct_hosts",
    "active_listings",
    "total_stays",
    "estimated_revenue",
    "revenue_per_active_listing",
]
