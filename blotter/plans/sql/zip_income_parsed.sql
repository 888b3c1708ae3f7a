SELECT DISTINCT zip_code, median_income FROM income_parsed
