-- Exact quartiles and median (linear interpolation) of duration and distance.
WITH with_distance AS (
  SELECT *, 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_km
  FROM (SELECT *, pow(sin(radians(pickup_latitude - dropoff_latitude) / 2), 2)
       + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
         * pow(sin(radians(pickup_longitude - dropoff_longitude) / 2), 2) AS a FROM taxi_trips)
)
SELECT 'trip_duration' AS column, 0.25::DOUBLE AS p, quantile_cont(trip_duration, 0.25) AS value, count(trip_duration)::BIGINT AS n FROM with_distance WHERE trip_duration IS NOT NULL
UNION ALL
SELECT 'trip_duration' AS column, 0.5::DOUBLE AS p, quantile_cont(trip_duration, 0.5) AS value, count(trip_duration)::BIGINT AS n FROM with_distance WHERE trip_duration IS NOT NULL
UNION ALL
SELECT 'trip_duration' AS column, 0.75::DOUBLE AS p, quantile_cont(trip_duration, 0.75) AS value, count(trip_duration)::BIGINT AS n FROM with_distance WHERE trip_duration IS NOT NULL
UNION ALL
SELECT 'distance_km' AS column, 0.25::DOUBLE AS p, quantile_cont(distance_km, 0.25) AS value, count(distance_km)::BIGINT AS n FROM with_distance WHERE distance_km IS NOT NULL
UNION ALL
SELECT 'distance_km' AS column, 0.5::DOUBLE AS p, quantile_cont(distance_km, 0.5) AS value, count(distance_km)::BIGINT AS n FROM with_distance WHERE distance_km IS NOT NULL
UNION ALL
SELECT 'distance_km' AS column, 0.75::DOUBLE AS p, quantile_cont(distance_km, 0.75) AS value, count(distance_km)::BIGINT AS n FROM with_distance WHERE distance_km IS NOT NULL;
