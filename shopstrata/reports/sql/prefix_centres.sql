-- The median coordinates of each zip prefix.
SELECT geolocation_zip_code_prefix AS zip_prefix, count(*) AS points,
       median(geolocation_lat::DOUBLE) AS lat, median(geolocation_lng::DOUBLE) AS lng
FROM raw_geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 GROUP BY zip_prefix
