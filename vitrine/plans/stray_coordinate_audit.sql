-- Prefixes with samples more than a degree off the median, and how far these move the mean.
WITH samples AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           median(geolocation_lat) OVER w AS mid_lat, median(geolocation_lng) OVER w AS mid_lng
    FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
    WINDOW w AS (PARTITION BY geolocation_zip_code_prefix)
), marked AS (
    SELECT *, abs(lat - mid_lat) > 1 OR abs(lng - mid_lng) > 1 AS stray FROM samples
)
SELECT zip_code_prefix, count(*) AS samples, count_if(stray) AS stray_samples,
       sqrt((avg(lat) - avg(lat) FILTER (NOT stray)) ** 2 + (avg(lng) - avg(lng) FILTER (NOT stray)) ** 2) AS shift_degrees
FROM marked GROUP BY zip_code_prefix HAVING count_if(stray) > 0
