-- Complete trips as a ten-value feature vector and the duration label.
WITH with_distance AS (
  SELECT *, 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_km
  FROM (SELECT *, pow(sin(radians(pickup_latitude - dropoff_latitude) / 2), 2)
       + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
         * pow(sin(radians(pickup_longitude - dropoff_longitude) / 2), 2) AS a FROM taxi_trips)
)
SELECT id, [hour(pickup_datetime)::DOUBLE, (isodow(pickup_datetime) - 1)::DOUBLE, month(pickup_datetime)::DOUBLE,
    dayofyear(pickup_datetime)::DOUBLE, passenger_count::DOUBLE, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, distance_km]::DOUBLE[] AS features, trip_duration::DOUBLE AS label
FROM with_distance
WHERE pickup_datetime IS NOT NULL
    AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
    AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
    AND dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
    AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude);
