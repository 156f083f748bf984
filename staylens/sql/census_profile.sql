SELECT * FROM census_profile
