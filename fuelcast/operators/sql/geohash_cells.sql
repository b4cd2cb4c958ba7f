-- uses: located_observations
SELECT event_id, latitude, longitude, geohash FROM located_observations
