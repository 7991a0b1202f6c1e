"""Reference SQL (DuckDB dialect) for the raw and staged trip checks."""

from __future__ import annotations

from .serving_sql import STAGED_GREEN_SQL, STAGED_YELLOW_SQL, current_rows_sql, dedup_order_sql

_M = "DECIMAL(38,9)"
_STAGED_BOTH = f"""(
  SELECT * FROM ({STAGED_GREEN_SQL}) g
  UNION ALL
  SELECT * FROM ({STAGED_YELLOW_SQL}) y)"""

_PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
           "fhv": "pickup_datetime"}


def _dup_keys(service: str) -> str:
    p = _PICKUP[service]
    return f"""
    SELECT '{service}' AS taxitype, CAST(VendorID AS BIGINT) AS vendorid, {p} AS pickup_datetime,
           count(*) AS row_count, count(DISTINCT c) AS distinct_rows,
           count(DISTINCT c) = 1 AS exact_repeat
    FROM (SELECT *, to_json(t) AS c FROM ({current_rows_sql(service + '_trips')}) t) r
    WHERE VendorID IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) > 1"""


DUPLICATE_TRIP_KEYS_SQL = _dup_keys("green") + "\nUNION ALL\n" + _dup_keys("yellow")

CROSS_SERVICE_KEY_COLLISIONS_SQL = f"""
SELECT g.tripid, g.vendorid, g.pickup_datetime, g.total_amount AS green_total_amount,
       y.total_amount AS yellow_total_amount
FROM ({STAGED_GREEN_SQL}) g JOIN ({STAGED_YELLOW_SQL}) y ON g.tripid = y.tripid"""


def _stray(service: str) -> str:
    p = _PICKUP[service]
    return f"""
    SELECT split_part(source_file, '_tripdata_', 1) AS service, source_file,
           CAST(date_trunc('month', {p}) AS TIMESTAMP) AS pickup_month,
           count(*) AS row_count, min({p}) AS min_pickup, max({p}) AS max_pickup
    FROM ({current_rows_sql(service + '_trips')}) c
    WHERE strftime({p}, '%Y-%m') <> regexp_extract(source_file, '_tripdata_(\\d{{4}}-\\d{{2}})', 1)
    GROUP BY 1, 2, 3"""


STRAY_PICKUP_DATES_SQL = "\nUNION ALL\n".join(_stray(s) for s in ("yellow", "green", "fhv"))


def _reconcile(service: str) -> str:
    p = _PICKUP[service]
    order_sql = dedup_order_sql(service)
    return f"""
    SELECT '{service}' AS service, r.source_file, r.raw_rows,
           coalesce(l.lake_rows, 0) AS lake_rows, coalesce(l.null_vendor_rows, 0) AS null_vendor_rows,
           coalesce(s.staged_rows, 0) AS staged_rows
    FROM (SELECT source_file, count(*) AS raw_rows FROM {service}_trips GROUP BY 1) r
    LEFT JOIN (SELECT source_file, count(*) AS lake_rows,
                      count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows
               FROM ({current_rows_sql(service + '_trips')}) c GROUP BY 1) l USING (source_file)
    LEFT JOIN (SELECT source_file, count(*) AS staged_rows FROM (
                 SELECT source_file, row_number() OVER (PARTITION BY VendorID, {p}
                                                        ORDER BY {order_sql}) AS rn
                 FROM ({current_rows_sql(service + '_trips')}) c WHERE VendorID IS NOT NULL) k
               WHERE rn = 1 GROUP BY 1) s USING (source_file)"""


RECONCILE_FILE_COUNTS_SQL = _reconcile("green") + "\nUNION ALL\n" + _reconcile("yellow")

SPEED_OUTLIERS_SQL = f"""
SELECT taxitype, tripid, pickup_datetime, duration_seconds, trip_distance,
       CASE WHEN duration_seconds > 0
            THEN CAST(trip_distance AS DOUBLE) * 3600 / duration_seconds END AS mph,
       CASE WHEN duration_seconds <= 0 THEN 'non_positive_duration' ELSE 'too_fast' END AS reason
FROM (SELECT taxitype, tripid, pickup_datetime, trip_distance,
             CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) AS duration_seconds
      FROM {_STAGED_BOTH} s) d
WHERE duration_seconds <= 0 OR trip_distance * 3600 > duration_seconds * 100"""

_PARTS = " + ".join(f"coalesce({c}, 0)" for c in
                    ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                     "improvement_surcharge", "congestion_surcharge"])

FARE_CONSISTENCY_CHECK_SQL = f"""
SELECT taxitype, tripid, total_amount, CAST(parts AS {_M}) AS parts,
       CAST(total_amount - parts AS {_M}) AS difference
FROM (SELECT taxitype, tripid, total_amount, {_PARTS} AS parts FROM {_STAGED_BOTH} s) p
WHERE total_amount IS NOT NULL AND abs(total_amount - parts) > 0.01"""

_CURRENT_FHV = current_rows_sql("fhv_trips")

FHV_BASE_MONTHLY_TRIPS_SQL = f"""
SELECT base, period, count(*) AS trips, count(PUlocationID) AS known_pickup_zone,
       count(*) FILTER (WHERE SR_Flag = 1) AS shared_rides,
       count(*) FILTER (WHERE aff IS NOT NULL AND aff <> base) AS affiliated_elsewhere
FROM (SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base,
             regexp_extract(source_file, '_tripdata_(\\d{{4}}-\\d{{2}})', 1) AS period,
             PUlocationID, SR_Flag,
             upper(regexp_replace(Affiliated_base_number, '^\\s+|\\s+$', '', 'g')) AS aff
      FROM ({_CURRENT_FHV}) c) f
GROUP BY 1, 2"""

FHV_BOROUGH_PICKUPS_SQL = f"""
SELECT CASE WHEN c.PUlocationID IS NULL THEN 'Missing'
            WHEN z.borough IS NULL THEN 'Not in lookup' ELSE z.borough END AS pickup_borough,
       CAST(date_trunc('month', c.pickup_datetime) AS TIMESTAMP) AS pickup_month,
       count(*) AS trips
FROM ({_CURRENT_FHV}) c
LEFT JOIN (SELECT CAST(locationid AS BIGINT) AS id, min(borough) AS borough FROM zone_lookup
           WHERE locationid IS NOT NULL GROUP BY 1) z ON c.PUlocationID = z.id
GROUP BY 1, 2"""


def _classified(service: str) -> str:
    p = _PICKUP[service]
    order_sql = dedup_order_sql(service)
    ids = "(SELECT CAST(locationid AS BIGINT) FROM zone_lookup WHERE locationid IS NOT NULL)"
    return f"""
    SELECT '{service}' AS taxitype,
      CASE WHEN VendorID IS NULL THEN 'null_vendor'
           WHEN PULocationID IS NULL OR PULocationID NOT IN {ids} THEN 'unknown_pickup_zone'
           WHEN DOLocationID IS NULL OR DOLocationID NOT IN {ids} THEN 'unknown_dropoff_zone'
           WHEN payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
             THEN 'bad_payment_type'
           WHEN rn > 1 THEN 'duplicate_key'
           ELSE 'accepted' END AS reason
    FROM (SELECT *, CASE WHEN VendorID IS NOT NULL THEN
                   row_number() OVER (PARTITION BY VendorID, {p} ORDER BY {order_sql}) END AS rn
          FROM ({current_rows_sql(service + '_trips')}) c) r"""


VALIDATE_AND_QUARANTINE_TRIPS_SQL = f"""
SELECT taxitype, reason, count(*) AS row_count
FROM ({_classified('green')} UNION ALL {_classified('yellow')}) x
GROUP BY 1, 2"""
