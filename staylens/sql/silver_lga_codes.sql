SELECT * FROM silver_lga_codes
