-- Accounts registered before :as_of and by its end, by the status of their latest row.
WITH accounts AS (
  SELECT
    max_by(status, id) AS status,
    min(created_at div 86400) FILTER (WHERE created_at BETWEEN 0 AND 2147483647) AS first_day
  FROM app_users
  WHERE uuid IS NOT NULL
  GROUP BY uuid
)
SELECT
  decode(status, 0, 'Active', NULL, 'Unknown', 'Closed') AS label,
  count_if(first_day < unix_date(:as_of)) AS prev,
  count_if(first_day <= unix_date(:as_of)) AS curr
FROM accounts
GROUP BY label
