-- Every zip_income row with its income text reduced to digits and dots, read as a double.
SELECT zip_code, TRY_CAST(regexp_replace(income_text, '[^0-9.]', '', 'g') AS DOUBLE) AS median_income
FROM zip_income
