"""Reference SQL (DuckDB dialect) for the revenue of each zone version."""

from __future__ import annotations

from .serving_sql import STAGED_GREEN_SQL, STAGED_YELLOW_SQL

ZONE_HISTORY_REVENUE_SQL = f"""
WITH listed AS (
  SELECT * FROM zone_deliveries
  QUALIFY row_number() OVER (PARTITION BY delivered_at, locationid ORDER BY row_id DESC) = 1),
times AS (SELECT DISTINCT delivered_at FROM zone_deliveries),
starts AS (
  SELECT n.* FROM listed n WHERE NOT EXISTS (
    SELECT 1 FROM listed p WHERE p.locationid = n.locationid AND p.borough = n.borough
      AND p.zone = n.zone AND p.service_zone = n.service_zone
      AND p.delivered_at = (SELECT max(t.delivered_at) FROM times t
                            WHERE t.delivered_at < n.delivered_at))),
versions AS (
  SELECT s.locationid, s.delivered_at AS valid_from,
         (SELECT min(t.delivered_at) FROM times t
          WHERE t.delivered_at > s.delivered_at AND NOT EXISTS (
            SELECT 1 FROM listed l WHERE l.delivered_at = t.delivered_at
              AND l.locationid = s.locationid AND l.borough = s.borough AND l.zone = s.zone
              AND l.service_zone = s.service_zone)) AS valid_to,
         s.borough, s.zone, s.service_zone
  FROM starts s),
trips AS (
  SELECT pickup_locationid, pickup_datetime, total_amount FROM ({STAGED_GREEN_SQL})
  UNION ALL
  SELECT pickup_locationid, pickup_datetime, total_amount FROM ({STAGED_YELLOW_SQL}))
SELECT v.locationid, v.valid_from, v.valid_to, v.borough, v.zone, v.service_zone,
       count(t.pickup_datetime) AS trips, CAST(sum(t.total_amount) AS DECIMAL(38,9)) AS total_amount
FROM versions v LEFT JOIN trips t
  ON t.pickup_locationid = v.locationid AND t.pickup_datetime >= v.valid_from
     AND (v.valid_to IS NULL OR t.pickup_datetime < v.valid_to)
GROUP BY ALL"""
