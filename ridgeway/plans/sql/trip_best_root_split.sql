-- The best exact root split: least weighted variance, near-ties to the lowest position, then threshold.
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
),
centre AS (SELECT avg(trip_duration::DOUBLE) AS c FROM cleaned),
long AS (
  SELECT unnest([hour(pickup_datetime)::DOUBLE, (isodow(pickup_datetime) - 1)::DOUBLE, month(pickup_datetime)::DOUBLE,
    dayofyear(pickup_datetime)::DOUBLE, passenger_count::DOUBLE, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, distance_km]::DOUBLE[]) AS value, unnest(range(1, 11)) AS position,
         trip_duration::DOUBLE - centre.c AS y
  FROM cleaned, centre
),
per_value AS (
  SELECT position, value, count(*) AS cnt, sum(y) AS s, sum(y * y) AS s2
  FROM long GROUP BY position, value
),
running AS (
  SELECT position, value,
         lead(value) OVER w AS next_value,
         sum(cnt) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nl,
         sum(s) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sl,
         sum(s2) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s2l,
         sum(cnt) OVER (PARTITION BY position) AS n,
         sum(s) OVER (PARTITION BY position) AS st,
         sum(s2) OVER (PARTITION BY position) AS s2t
  FROM per_value
  WINDOW w AS (PARTITION BY position ORDER BY value)
),
candidates AS (
  SELECT
    (['hour', 'weekday', 'month', 'day_of_year', 'passenger_count', 'pickup_longitude',
      'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude', 'distance_km'])[position] AS feature,
    position::INTEGER AS position,
    CASE WHEN (value + next_value) / 2 >= next_value THEN value ELSE (value + next_value) / 2 END AS threshold,
    nl::BIGINT AS left_rows,
    (n - nl)::BIGINT AS right_rows,
    ((s2l - sl * sl / nl) + ((s2t - s2l) - (st - sl) * (st - sl) / (n - nl))) / n AS score,
    (SELECT c FROM centre) + sl / nl AS left_mean,
    (SELECT c FROM centre) + (st - sl) / (n - nl) AS right_mean
  FROM running
  WHERE next_value IS NOT NULL AND nl >= 5 AND n - nl >= 5
),
best AS (SELECT min(score) AS b FROM candidates)
SELECT feature, position, threshold, left_rows, right_rows, score, left_mean, right_mean
FROM candidates, best
WHERE score <= b + 1e-9 * abs(b)
ORDER BY position, threshold
LIMIT 1;
