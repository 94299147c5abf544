-- Postcode ranges copied unchanged.
SELECT * FROM zip_ranges
