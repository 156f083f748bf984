SELECT * FROM silver_facts
