SELECT geolocation_zip_code_prefix, count(*) AS points, avg(latitude) AS avg_latitude,
  avg(longitude) AS avg_longitude, count(DISTINCT geolocation_city) AS cities
FROM dim_geolocation GROUP BY geolocation_zip_code_prefix
