"""Reference SQL (DuckDB dialect) for the analytical reports.

Trip reports read the corrected fact; ranking reports read the mart as modelled.
Approximate reports have no entry here: their tests check error bounds instead.
"""

from __future__ import annotations

from .serving_sql import FACT_TRIPS_CORRECTED_SQL, MONTHLY_ZONE_REVENUE_SQL, month_sql

_M = "DECIMAL(38,9)"
_FACT = f"WITH fact AS ({FACT_TRIPS_CORRECTED_SQL})\n"
_MART = f"WITH mart AS ({MONTHLY_ZONE_REVENUE_SQL})\n"
_MONTH = month_sql("pickup_datetime")

DAILY_TRIP_COUNTS_SQL = _FACT + f"""
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_day, count(*) AS trips,
       CAST(sum(total_amount) AS {_M}) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_total
FROM fact GROUP BY 1, 2"""

ZONE_PAIR_FLOWS_SQL = _FACT + f"""
SELECT service_type, pickup_locationid, dropoff_locationid, count(*) AS trips,
       CAST(sum(total_amount) AS {_M}) AS revenue,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM fact GROUP BY 1, 2, 3"""

BOROUGH_PAIR_FLOWS_SQL = _FACT + f"""
SELECT service_type, {_MONTH} AS revenue_month, pickup_borough, dropoff_borough,
       count(*) AS trips, CAST(sum(total_amount) AS {_M}) AS revenue,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM fact GROUP BY 1, 2, 3, 4"""

BOROUGH_REVENUE_ROLLUP_SQL = _FACT + f"""
SELECT pickup_borough, revenue_month, service_type,
       CAST(CASE grouping(pickup_borough, revenue_month, service_type)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 5 THEN 2 ELSE 3 END AS INTEGER) AS level,
       count(*) AS trips, CAST(sum(total_amount) AS {_M}) AS revenue
FROM (SELECT pickup_borough, {_MONTH} AS revenue_month, service_type, total_amount FROM fact) f
GROUP BY GROUPING SETS ((pickup_borough, revenue_month, service_type),
                        (pickup_borough, revenue_month), (revenue_month), ())"""

PAYMENT_MIX_BY_MONTH_SQL = _FACT + f"""
SELECT service_type, revenue_month, payment_desc, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service_type, revenue_month) AS share
FROM (SELECT service_type, {_MONTH} AS revenue_month, payment_desc, count(*) AS trips
      FROM fact GROUP BY 1, 2, 3) c"""

TIP_RATE_BY_ZONE_SQL = _FACT + f"""
SELECT service_type, pickup_locationid, min(pickup_zone) AS pickup_zone,
       count(*) AS card_trips, CAST(sum(tip_amount) AS {_M}) AS tips,
       CAST(sum(fare_amount) AS {_M}) AS fares,
       CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_rate
FROM fact WHERE payment_type = 1 AND fare_amount > 0
GROUP BY 1, 2"""

TRIP_DURATION_STATS_SQL = _FACT + f"""
SELECT service_type, revenue_month, count(*) AS trips, min(s) AS min_seconds,
       max(s) AS max_seconds, avg(s) / 60.0 AS avg_minutes,
       count(*) FILTER (WHERE s <= 0) AS non_positive,
       count(*) FILTER (WHERE s > 86400) AS over_day
FROM (SELECT service_type, {_MONTH} AS revenue_month,
             CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) AS s FROM fact) f
GROUP BY 1, 2"""

HOURLY_PICKUP_PROFILE_SQL = _FACT + """
SELECT service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       avg(CAST(fare_amount AS DOUBLE)) AS avg_fare
FROM fact GROUP BY 1, 2, 3"""

AIRPORT_TRIP_SHARE_SQL = _FACT + f"""
, airports AS (SELECT DISTINCT CAST(locationid AS BIGINT) AS id FROM zone_lookup
               WHERE service_zone = 'Airports')
SELECT service_type, {_MONTH} AS revenue_month, count(*) AS trips,
       count(*) FILTER (WHERE pickup_locationid IN (SELECT id FROM airports)
                           OR dropoff_locationid IN (SELECT id FROM airports)) AS airport_trips,
       CAST(count(*) FILTER (WHERE pickup_locationid IN (SELECT id FROM airports)
                                OR dropoff_locationid IN (SELECT id FROM airports)) AS DOUBLE)
         / count(*) AS share
FROM fact GROUP BY 1, 2"""

VENDOR_MONTHLY_SUMMARY_SQL = _FACT + f"""
SELECT vendorid, service_type, {_MONTH} AS revenue_month, count(*) AS trips,
       CAST(sum(total_amount) AS {_M}) AS revenue,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM fact GROUP BY 1, 2, 3"""

MONTH_OVER_MONTH_ZONE_REVENUE_SQL = _MART + f"""
SELECT m.revenue_zone, m.revenue_month, m.service_type,
       m.monthly_revenue_total_amount AS revenue,
       p.monthly_revenue_total_amount AS prev_revenue,
       CAST(m.monthly_revenue_total_amount - p.monthly_revenue_total_amount AS {_M}) AS change
FROM mart m LEFT JOIN mart p
  ON p.revenue_zone = m.revenue_zone AND p.service_type = m.service_type
 AND p.revenue_month = m.revenue_month - INTERVAL 1 MONTH"""

ZONE_REVENUE_RANK_SQL = _MART + """
SELECT revenue_zone, revenue_month, service_type,
       CAST(dense_rank() OVER (PARTITION BY revenue_month, service_type
            ORDER BY monthly_revenue_total_amount DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(monthly_revenue_total_amount AS DOUBLE)
         / CAST(sum(monthly_revenue_total_amount) OVER (PARTITION BY revenue_month, service_type)
                AS DOUBLE) AS revenue_share
FROM mart"""

TOP_ZONES_BY_REVENUE_SQL = _MART + """
SELECT revenue_month, service_type, rank, revenue_zone, monthly_revenue_total_amount,
       total_monthly_trips
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY revenue_month, service_type
              ORDER BY monthly_revenue_total_amount DESC NULLS LAST,
                       revenue_zone ASC) AS INTEGER) AS rank FROM mart) r
WHERE rank <= 5"""

RUNNING_DAILY_REVENUE_SQL = _FACT + f"""
SELECT service_type, pickup_day, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY service_type, date_trunc('month', pickup_day)
            ORDER BY pickup_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {_M})
         AS month_to_date
FROM (SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_day,
             CAST(coalesce(sum(total_amount), 0) AS {_M}) AS daily_revenue
      FROM fact GROUP BY 1, 2) d"""

SERVICE_SHARE_BY_BOROUGH_SQL = _FACT + f"""
SELECT pickup_borough, {_MONTH} AS revenue_month,
       count(*) FILTER (WHERE service_type = 'green') AS green_trips,
       count(*) FILTER (WHERE service_type = 'yellow') AS yellow_trips,
       CAST(count(*) FILTER (WHERE service_type = 'green') AS DOUBLE)
         / (count(*) FILTER (WHERE service_type = 'green')
            + count(*) FILTER (WHERE service_type = 'yellow')) AS green_share
FROM fact GROUP BY 1, 2"""

CONGESTION_SURCHARGE_BY_MONTH_SQL = _FACT + f"""
SELECT service_type, {_MONTH} AS revenue_month, count(*) AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS null_surcharge,
       CAST(sum(congestion_surcharge) AS {_M}) AS surcharge_total
FROM fact GROUP BY 1, 2"""

MONTHLY_SERVICE_SUMMARY_SQL = _FACT + f"""
SELECT service_type, revenue_month, trips, revenue, avg_fare, avg_distance,
       CAST(card_trips AS DOUBLE) / trips AS card_share,
       CAST(trips AS DOUBLE) / dayofmonth(last_day(revenue_month)) AS trips_per_day
FROM (SELECT service_type, {_MONTH} AS revenue_month, count(*) AS trips,
             CAST(sum(total_amount) AS {_M}) AS revenue,
             avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
             avg(CAST(trip_distance AS DOUBLE)) AS avg_distance,
             count(*) FILTER (WHERE payment_type = 1) AS card_trips
      FROM fact GROUP BY 1, 2) s"""

ZONE_COVERAGE_GAPS_SQL = _FACT + f"""
, months AS (SELECT DISTINCT service_type, {_MONTH} AS revenue_month FROM fact),
  zones AS (SELECT CAST(locationid AS BIGINT) AS locationid, min(zone) AS zone
            FROM zone_lookup WHERE borough <> 'Unknown' GROUP BY 1),
  seen AS (SELECT DISTINCT service_type, {_MONTH} AS revenue_month,
                  pickup_locationid AS locationid FROM fact)
SELECT m.service_type, m.revenue_month, z.locationid, z.zone
FROM months m, zones z
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.service_type = m.service_type
                  AND s.revenue_month = m.revenue_month AND s.locationid = z.locationid)"""
