-- Centre, commonest city and commonest state of each zip prefix.
WITH votes AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_city, geolocation_state,
           count(geolocation_city) OVER (PARTITION BY zip_prefix, geolocation_city) AS for_city,
           count(geolocation_state) OVER (PARTITION BY zip_prefix, geolocation_state) AS for_state
    FROM raw_geolocation WHERE zip_prefix IS NOT NULL
)
SELECT zip_prefix, coalesce(points, 0) AS points, lat, lng,
       first(geolocation_city ORDER BY for_city DESC, geolocation_city) AS city,
       first(geolocation_state ORDER BY for_state DESC, geolocation_state) AS state
FROM votes LEFT JOIN ${prefix_centres} USING (zip_prefix) GROUP BY ALL
