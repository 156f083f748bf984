SELECT * FROM silver_lga_suburbs
