"""Staging as catalog views, which show what has landed at the time they are read.

A view made from a DataFrame keeps the list of files that its tables had then. These views are SQL
text over the tables' folders instead, so each read lists the files anew and a load that arrives
later shows up. They give the rows that ``plans.staging`` gives.
"""

from __future__ import annotations

from ..functions.expressions import PAYMENT_LABELS
from ..operators.joins import is_small
from ..sources.tables import TRIP_TABLES, Tables
from .staging import MONEY_COLUMNS, ROWS_PER_RANGE, ServiceSpec

CURRENT_ROWS = """
SELECT {hint} t.* FROM {trips} t LEFT SEMI JOIN (
  SELECT source_file, max_by(load_id, struct(landed_at, load_id)) AS load_id
  FROM (SELECT DISTINCT source_file, load_id FROM {trips}) LEFT JOIN
       (SELECT load_id, landed_at FROM {landed}) USING (load_id)
  GROUP BY source_file) latest
ON t.source_file = latest.source_file AND t.load_id = latest.load_id"""

STAGED_ROWS = """
SELECT '{service}' AS taxitype,
  md5(concat_ws('-', CAST({vendor} AS string),
                substring(CAST({pickup} AS string), 1, 19) || '+00')) AS tripid,
  CAST({vendor} AS bigint) AS vendorid, CAST(RatecodeID AS bigint) AS ratecodeid,
  CAST(PULocationID AS bigint) AS pickup_locationid, CAST(DOLocationID AS bigint) AS dropoff_locationid,
  CAST({pickup} AS timestamp_ntz) AS pickup_datetime, CAST({dropoff} AS timestamp_ntz) AS dropoff_datetime,
  store_and_fwd_flag, CAST(passenger_count AS bigint) AS passenger_count,
  CAST(trip_distance AS decimal(38,9)) AS trip_distance, CAST({trip_type} AS bigint) AS trip_type,
  {money}, CAST(payment_type AS bigint) AS payment_type,
  CASE payment_type {labels} END AS {payment_label},
  CAST(congestion_surcharge AS decimal(38,9)) AS congestion_surcharge
FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS place
      FROM ({current}) WHERE {vendor} IS NOT NULL)
WHERE place = 1"""


def staging_sql(tables: Tables, spec: ServiceSpec, by_time: bool = False) -> str:
    """The SELECT text of one service's staged trips, ``by_time`` as in ``staging.stage_trips``."""
    folder = lambda name: f"parquet.`{tables.path(name)}`"
    hints = ["BROADCAST(latest)"] if is_small(tables.landed) else []
    if by_time:
        ranges = -(-tables.trips(spec.name).count() // ROWS_PER_RANGE) or 1
        hints.append(f"REPARTITION_BY_RANGE({ranges}, {spec.pickup})")
    hint = f"/*+ {', '.join(hints)} */" if hints else ""
    return STAGED_ROWS.format(
        service=spec.name, vendor=spec.vendor, pickup=spec.pickup, dropoff=spec.dropoff,
        trip_type="trip_type" if spec.trip_type_from_data else "1",
        money=", ".join(f"CAST({c} AS decimal(38,9)) AS {c}" for c in MONEY_COLUMNS[:7]),
        labels=" ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items()),
        payment_label=spec.payment_desc_name, keys=", ".join(spec.dedup_keys),
        order=", ".join(f"{c} ASC NULLS LAST" for c in spec.tiebreak),
        current=CURRENT_ROWS.format(hint=hint, trips=folder(TRIP_TABLES[spec.name]),
                                    landed=folder("landed_files")))


def publish(tables: Tables, spec: ServiceSpec, limit: int | None = None,
            database: str | None = None, by_time: bool = False) -> str:
    """Create or replace the service's staging view, of all rows or of those with the ``limit``
    smallest trip ids; returns its name.

    ``by_time`` gives its rows in ranges of pickup times, ready to be stored by month.
    The view ends with the session, or, if a ``database`` is named, stays in the catalog.
    """
    name, kind = f"stg_{spec.name}_tripdata", "TEMPORARY VIEW"
    if database:
        tables.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        name, kind = f"{database}.{name}", "VIEW"
    cap = f" ORDER BY tripid LIMIT {limit}" if limit else ""
    tables.spark.sql(f"CREATE OR REPLACE {kind} {name} AS "
                     f"SELECT * FROM ({staging_sql(tables, spec, by_time)}){cap}")
    return name
