SELECT * FROM silver_census_g01
