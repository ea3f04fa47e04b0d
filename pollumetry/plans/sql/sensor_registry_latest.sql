-- Newest registration row per sensor.
SELECT sensor_id, location_id, sensor_type_id, sensor_type, manufacturer, pin, latitude, longitude, altitude,
       country, exact_location, indoor, timezone('UTC', registered_at) AS registered_at
FROM sensor_registry
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY registered_at DESC) = 1
