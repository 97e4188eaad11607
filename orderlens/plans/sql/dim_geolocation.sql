SELECT * FROM dim_geolocation
