-- The notifications with a real date, and the days that each took to arrive.
SELECT *, received_at::DATE - day AS delay
FROM keyed_notifications
WHERE day IS NOT NULL
