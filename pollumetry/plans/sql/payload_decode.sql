-- Message text of every record.
SELECT decode(value) AS value FROM sensor_messages
