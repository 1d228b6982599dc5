-- Accounts registered per day and sign-up channel up to :as_of, and how many have ever signed in.
WITH registered AS (
  SELECT DISTINCT date_from_unix_date(int(created_at div 86400)) AS reg_day, reg_platform, uuid
  FROM app_users
  WHERE reg_platform IS NOT NULL AND created_at BETWEEN 0 AND 2147483647
),
signed_in AS (
  SELECT DISTINCT user_id FROM user_devices WHERE user_id IS NOT NULL
)
SELECT reg_day, reg_platform, count(uuid) AS accounts, count(user_id) AS with_device
FROM registered
LEFT JOIN signed_in ON uuid = user_id
WHERE reg_day <= :as_of
GROUP BY reg_day, reg_platform
