-- Calendar parts of the pickup time, weekday in both codings.
SELECT
  id,
  hour(pickup_datetime)::INTEGER AS hour,
  (isodow(pickup_datetime) - 1)::INTEGER AS weekday_monday0,
  (dayofweek(pickup_datetime) + 1)::INTEGER AS weekday_sunday1,
  month(pickup_datetime)::INTEGER AS month,
  dayofyear(pickup_datetime)::INTEGER AS day_of_year
FROM taxi_trips;
