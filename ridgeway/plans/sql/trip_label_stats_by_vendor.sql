-- Count, mean and population variance of trip duration per vendor.
SELECT vendor_id, count(*)::BIGINT AS rows, avg(trip_duration) AS mean_duration,
       var_pop(trip_duration) AS var_duration
FROM taxi_trips
GROUP BY vendor_id;
