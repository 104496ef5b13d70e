-- Rows left after each cleaning step of the training trips.
WITH with_distance AS (
  SELECT *, 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_km
  FROM (SELECT *, pow(sin(radians(pickup_latitude - dropoff_latitude) / 2), 2)
       + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
         * pow(sin(radians(pickup_longitude - dropoff_longitude) / 2), 2) AS a FROM taxi_trips)
),
complete AS (SELECT * FROM with_distance WHERE pickup_datetime IS NOT NULL
    AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
    AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
    AND dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
    AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude)),
positive AS (
  SELECT * FROM complete
  WHERE distance_km > 0 AND passenger_count > 0 AND trip_duration > 0
),
d_q AS (SELECT quantile_cont(distance_km, 0.25) AS q1, quantile_cont(distance_km, 0.75) AS q3 FROM positive),
d_kept AS (
  SELECT positive.* FROM positive, d_q
  WHERE distance_km BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
t_q AS (SELECT quantile_cont(trip_duration, 0.25) AS q1, quantile_cont(trip_duration, 0.75) AS q3 FROM d_kept),
t_kept AS (
  SELECT d_kept.* FROM d_kept, t_q
  WHERE trip_duration BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)
SELECT 'input' AS step, 1 AS position, (SELECT count(*) FROM taxi_trips)::BIGINT AS rows
UNION ALL SELECT 'complete', 2, (SELECT count(*) FROM complete)::BIGINT
UNION ALL SELECT 'positive', 3, (SELECT count(*) FROM positive)::BIGINT
UNION ALL SELECT 'distance_fence', 4, (SELECT count(*) FROM d_kept)::BIGINT
UNION ALL SELECT 'duration_fence', 5, (SELECT count(*) FROM t_kept)::BIGINT;
