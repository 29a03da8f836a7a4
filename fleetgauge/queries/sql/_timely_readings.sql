-- Readings whose time is within a minute of their own arrival.
FROM ($_timed_readings)
WHERE reading_at BETWEEN arrived_at - INTERVAL 60 SECOND AND arrived_at + INTERVAL 60 SECOND
