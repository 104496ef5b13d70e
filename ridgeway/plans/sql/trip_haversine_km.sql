-- Haversine distance between pickup and dropoff, a capped at 1.
WITH with_distance AS (
  SELECT *, 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_km
  FROM (SELECT *, pow(sin(radians(pickup_latitude - dropoff_latitude) / 2), 2)
       + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
         * pow(sin(radians(pickup_longitude - dropoff_longitude) / 2), 2) AS a FROM taxi_trips)
)
SELECT id, distance_km FROM with_distance;
