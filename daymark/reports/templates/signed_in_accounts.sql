-- Accounts that signed in on each platform, on the day before :as_of and on that day.
WITH sightings AS (
  SELECT DISTINCT device_type, user_id, linked_at div 86400 = unix_date(:as_of) AS is_today
  FROM user_devices
  WHERE user_id IS NOT NULL
    AND linked_at >= 86400L * (unix_date(:as_of) - 1)
    AND linked_at < 86400L * (unix_date(:as_of) + 1)
)
SELECT platform AS label, count_if(NOT is_today) AS prev, count_if(is_today) AS curr
FROM sightings
JOIN platforms USING (device_type)
GROUP BY platform
