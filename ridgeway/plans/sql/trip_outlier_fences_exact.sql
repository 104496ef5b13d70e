-- Exact 1.5 IQR fences on distance, then on duration over the survivors.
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
d_q AS (SELECT quantile_cont(distance_km, 0.25) AS q1, quantile_cont(distance_km, 0.75) AS q3 FROM complete),
d_kept AS (
  SELECT complete.* FROM complete, d_q
  WHERE distance_km BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
t_q AS (SELECT quantile_cont(trip_duration, 0.25) AS q1, quantile_cont(trip_duration, 0.75) AS q3 FROM d_kept),
cleaned AS (
  SELECT d_kept.* FROM d_kept, t_q
  WHERE trip_duration BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)
SELECT 1 AS step, 'distance_km' AS column, (SELECT count(*) FROM complete)::BIGINT AS rows_in,
       q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM d_kept)::BIGINT AS rows_kept
FROM d_q
UNION ALL
SELECT 2, 'trip_duration', (SELECT count(*) FROM d_kept)::BIGINT,
       q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1),
       (SELECT count(*) FROM cleaned)::BIGINT
FROM t_q;
