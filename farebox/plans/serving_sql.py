"""Reference SQL (DuckDB dialect) for the staging and serving models.

Each constant states, over the raw tables registered as views under their own names,
what one model returns. Tests run these in DuckDB and compare the Spark results row
for row. The fragments mirror the model definitions, not the Spark plans.
"""

from __future__ import annotations

_MONEY = "DECIMAL(38,9)"
_MONEY_COLS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "total_amount", "congestion_surcharge"]


def current_rows_sql(table: str) -> str:
    """Rows of each file's latest load present in ``table`` (latest by landed_at)."""
    return f"""
    SELECT t.* FROM {table} t
    JOIN (
      SELECT source_file, load_id FROM (
        SELECT p.source_file, p.load_id,
               row_number() OVER (PARTITION BY p.source_file
                                  ORDER BY l.landed_at DESC NULLS LAST, p.load_id DESC) AS rn
        FROM (SELECT DISTINCT source_file, load_id FROM {table}) p
        LEFT JOIN landed_files l ON l.load_id = p.load_id) r
      WHERE rn = 1) k
    ON t.source_file = k.source_file AND t.load_id = k.load_id"""


def payment_label_sql(col: str) -> str:
    """SQL CASE giving the label of a payment code (NULL outside 1 to 6)."""
    return (f"CASE {col} WHEN 1 THEN 'CC' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' "
            f"WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknowns' WHEN 6 THEN 'Voided trip' END")


def dedup_order_sql(service: str) -> str:
    """The staging tie-break order of one service, ascending with NULLs last."""
    green = service == "green"
    p = "lpep" if green else "tpep"
    order = [f"{p}_dropoff_datetime", "PULocationID", "DOLocationID", "RatecodeID",
             "store_and_fwd_flag", "passenger_count", "trip_distance"]
    if green:
        order.append("trip_type")
    order += _MONEY_COLS[:7] + ["payment_type", "congestion_surcharge", "source_file",
                                "load_id"]
    return ", ".join(f"{c} ASC NULLS LAST" for c in order)


def staged_sql(service: str) -> str:
    """Staging of one service: latest loads, vendor present, first row per key."""
    green = service == "green"
    p = "lpep" if green else "tpep"
    table = f"{service}_trips"
    order_sql = dedup_order_sql(service)
    trip_type = "CAST(trip_type AS BIGINT)" if green else "CAST(1 AS BIGINT)"
    desc_name = "payment_desc" if green else "payment_type_description"
    money = ",\n      ".join(f"CAST({c} AS {_MONEY}) AS {c}" for c in _MONEY_COLS[:7])
    return f"""
    SELECT '{service}' AS taxitype,
      md5(CAST(VendorID AS VARCHAR) || '-' ||
          strftime({p}_pickup_datetime, '%Y-%m-%d %H:%M:%S') || '+00') AS tripid,
      CAST(VendorID AS BIGINT) AS vendorid,
      CAST(RatecodeID AS BIGINT) AS ratecodeid,
      CAST(PULocationID AS BIGINT) AS pickup_locationid,
      CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
      {p}_pickup_datetime AS pickup_datetime,
      {p}_dropoff_datetime AS dropoff_datetime,
      store_and_fwd_flag,
      CAST(passenger_count AS BIGINT) AS passenger_count,
      CAST(trip_distance AS {_MONEY}) AS trip_distance,
      {trip_type} AS trip_type,
      {money},
      CAST(payment_type AS BIGINT) AS payment_type,
      {payment_label_sql('payment_type')} AS {desc_name},
      CAST(congestion_surcharge AS {_MONEY}) AS congestion_surcharge
    FROM (
      SELECT *, row_number() OVER (PARTITION BY VendorID, {p}_pickup_datetime
                                   ORDER BY {order_sql}) AS rn
      FROM ({current_rows_sql(table)}) c
      WHERE VendorID IS NOT NULL) d
    WHERE rn = 1"""


STAGED_GREEN_SQL = staged_sql("green")
STAGED_YELLOW_SQL = staged_sql("yellow")

SEED_ZONES_SQL = f"""
SELECT CAST(locationid AS {_MONEY}) AS locationid, borough, zone, service_zone
FROM zone_lookup"""


def dim_zones_sql(corrected: bool) -> str:
    """The zone dimension, relabelling Bore (as written) or Boro (corrected)."""
    old = "Boro" if corrected else "Bore"
    return f"""
    SELECT CAST(locationid AS {_MONEY}) AS locationid, borough, zone,
           replace(service_zone, '{old}', 'Green') AS service_zone
    FROM zone_lookup"""


DIM_ZONES_SQL = dim_zones_sql(False)
DIM_ZONES_CORRECTED_SQL = dim_zones_sql(True)

_STAGED_COLUMNS = ("taxitype, tripid, vendorid, ratecodeid, pickup_locationid, "
                   "dropoff_locationid, pickup_datetime, dropoff_datetime, "
                   "store_and_fwd_flag, passenger_count, trip_distance, trip_type, "
                   "fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                   "improvement_surcharge, total_amount, payment_type, payment_desc, "
                   "congestion_surcharge")


def fact_sql(corrected: bool) -> str:
    """The fact table; as written the dropoff names also join on the pickup id."""
    do_key = "t.dropoff_locationid" if corrected else "t.pickup_locationid"
    return f"""
    WITH trips AS (
      SELECT * FROM ({STAGED_GREEN_SQL}) g
      UNION ALL
      SELECT * FROM ({STAGED_YELLOW_SQL}) y),
    zones AS (
      SELECT * FROM ({dim_zones_sql(corrected)}) z WHERE borough <> 'Unknown')
    SELECT t.tripid, t.vendorid, t.taxitype AS service_type, t.ratecodeid,
      t.pickup_locationid, pu.borough AS pickup_borough, pu.zone AS pickup_zone,
      t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
      t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
      t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
      t.tolls_amount, t.improvement_surcharge, t.total_amount, t.payment_type,
      t.payment_desc, t.congestion_surcharge
    FROM trips t
    JOIN zones pu ON t.pickup_locationid = pu.locationid
    JOIN zones dz ON {do_key} = dz.locationid"""


FACT_TRIPS_SQL = fact_sql(False)
FACT_TRIPS_CORRECTED_SQL = fact_sql(True)


def exact_mean_sql(col: str) -> str:
    """Mean of a DECIMAL(38,9) column rounded half away from zero to 9 decimals,
    computed on unscaled integers so that it stays exact."""
    s = f"sum(CAST({col} * 1000000000 AS HUGEINT))"
    n = f"count({col})"
    q = f"(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})))"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST("
            f"(CASE WHEN {q} < 0 THEN '-' ELSE '' END) || "
            f"CAST(abs({q}) // 1000000000 AS VARCHAR) || '.' || "
            f"lpad(CAST(abs({q}) % 1000000000 AS VARCHAR), 9, '0') AS {_MONEY}) END")


def month_sql(col: str) -> str:
    """Midnight on the first day of the timestamp's month."""
    return f"CAST(date_trunc('month', {col}) AS TIMESTAMP)"


def mart_sql(corrected: bool) -> str:
    """The monthly zone revenue mart over the fact as written or corrected."""
    sums = ",\n      ".join(f"CAST(sum({c}) AS {_MONEY}) AS monthly_revenue_{c}"
                            for c in _MONEY_COLS)
    return f"""
    SELECT pickup_zone AS revenue_zone, {month_sql('pickup_datetime')} AS revenue_month,
      service_type,
      {sums},
      count(tripid) AS total_monthly_trips,
      avg(passenger_count) AS avg_passenger_count,
      {exact_mean_sql('trip_distance')} AS avg_trip_distance
    FROM ({fact_sql(corrected)}) f
    GROUP BY 1, 2, 3"""


MONTHLY_ZONE_REVENUE_SQL = mart_sql(False)
MONTHLY_ZONE_REVENUE_CORRECTED_SQL = mart_sql(True)

STAGING_DEV_SAMPLE_SQL = f"""
SELECT * FROM (SELECT * FROM ({STAGED_GREEN_SQL}) g ORDER BY tripid LIMIT 100)
UNION ALL
SELECT * FROM (SELECT {_STAGED_COLUMNS.replace('payment_desc', 'payment_type_description AS payment_desc')}
               FROM ({STAGED_YELLOW_SQL}) y ORDER BY tripid LIMIT 100)"""
