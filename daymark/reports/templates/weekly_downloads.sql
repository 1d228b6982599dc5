-- Downloads gained per platform in the seven days up to :as_of, and in the seven days before.
-- A platform's level on a date is the highest reading of its last day with one, however old.
WITH levels AS (
  SELECT
    platform,
    max_by(downloads, record_date) AS today,
    coalesce(max_by(downloads, record_date) FILTER (WHERE record_date <= :as_of - 7), 0) AS week_ago,
    coalesce(max_by(downloads, record_date) FILTER (WHERE record_date <= :as_of - 14), 0) AS before
  FROM daily_downloads
  WHERE record_date <= :as_of
  GROUP BY platform
)
SELECT platform AS label, week_ago - before AS prev, today - week_ago AS curr
FROM levels
