"""Reference SQL (DuckDB dialect) for the landing, warehouse and lineage jobs."""

from __future__ import annotations

from ..plans.serving_sql import current_rows_sql

_PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
           "fhv": "pickup_datetime"}
_DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime",
            "fhv": "dropOff_datetime"}
_PERIOD = "regexp_extract(source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})', {})"


def _lake_parts(service: str) -> str:
    return f"""
    SELECT '{service}' AS taxitype, CAST({_PERIOD.format(1)} AS INTEGER) AS year,
           CAST({_PERIOD.format(2)} AS INTEGER) AS month, min(source_file) AS source_file,
           min(load_id) AS load_id, count(*) AS row_count
    FROM ({current_rows_sql(service + '_trips')}) c GROUP BY 1, 2, 3"""


INGEST_FILES_TO_LAKE_SQL = "\nUNION ALL\n".join(_lake_parts(s) for s in ("yellow", "green", "fhv"))


def _wh_days(service: str) -> str:
    vendors = "count(DISTINCT VendorID)" if service != "fhv" else "CAST(0 AS BIGINT)"
    return f"""
    SELECT '{service}' AS taxitype, CAST({_PICKUP[service]} AS DATE) AS pickup_day,
           count(*) AS row_count, {vendors} AS vendors
    FROM ({current_rows_sql(service + '_trips')}) c GROUP BY 1, 2"""


LAKE_TO_WAREHOUSE_SQL = "\nUNION ALL\n".join(_wh_days(s) for s in ("yellow", "green", "fhv"))

RELOAD_MONTH_SQL = """
SELECT source_file, load_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, VendorID, total_amount
FROM yellow_trips
WHERE source_file = 'yellow_tripdata_2019-06.csv.gz'
  AND load_id = (SELECT l.load_id FROM landed_files l
                 WHERE l.file_name = 'yellow_tripdata_2019-06.csv.gz'
                   AND l.load_id IN (SELECT load_id FROM yellow_trips)
                 ORDER BY l.landed_at DESC, l.load_id DESC LIMIT 1)"""

WAREHOUSE_DAY_RANGE_SCAN_SQL = f"""
SELECT source_file, load_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, VendorID, total_amount
FROM ({current_rows_sql('yellow_trips')}) c
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2020-02-28' AND DATE '2020-03-01'"""

FILE_LINEAGE_SQL = """
SELECT split_part(r.source_file, '_tripdata_', 1) AS service, r.source_file, r.load_id,
       l.file_modified_at, l.landed_at, r.row_count
FROM (SELECT source_file, load_id, count(*) AS row_count FROM (
        SELECT source_file, load_id FROM yellow_trips
        UNION ALL SELECT source_file, load_id FROM green_trips
        UNION ALL SELECT source_file, load_id FROM fhv_trips) a GROUP BY 1, 2) r
LEFT JOIN landed_files l ON l.load_id = r.load_id"""

CONFORM_TO_SCHEMA_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count AS Passenger_count, trip_distance AS Trip_distance, PULocationID,
       DOLocationID, RatecodeID AS RateCodeID, store_and_fwd_flag AS Store_and_fwd_flag,
       payment_type AS Payment_type, fare_amount AS Fare_amount, extra AS Extra,
       mta_tax AS MTA_tax, improvement_surcharge AS Improvement_surcharge,
       tip_amount AS Tip_amount, tolls_amount AS Tolls_amount, total_amount AS Total_amount
FROM ({current_rows_sql('yellow_trips')}) c"""

BACKFILL_REPORT_SQL = """
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS period
  FROM generate_series(DATE '2019-01-01', DATE '2021-07-01', INTERVAL 1 MONTH) AS g(m)),
expected AS (
  SELECT s.service, m.period, s.service || '_tripdata_' || m.period || '.csv.gz' AS file_name
  FROM (VALUES ('yellow'), ('green'), ('fhv')) AS s(service), months m),
attempts AS (
  SELECT file_name, arg_max(load_id, (landed_at, load_id)) AS load_id FROM landed_files
  WHERE status IN ('ok', 'partial') GROUP BY 1),
counts AS (
  SELECT load_id, count(*) AS row_count FROM (
    SELECT load_id FROM yellow_trips UNION ALL SELECT load_id FROM green_trips
    UNION ALL SELECT load_id FROM fhv_trips) t GROUP BY 1)
SELECT e.service, e.period, e.file_name,
       CASE WHEN a.load_id IS NOT NULL THEN 'loaded' ELSE 'missing' END AS status,
       a.load_id, coalesce(c.row_count, 0) AS row_count
FROM expected e LEFT JOIN attempts a USING (file_name) LEFT JOIN counts c ON c.load_id = a.load_id"""
