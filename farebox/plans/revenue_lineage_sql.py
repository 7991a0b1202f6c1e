"""Reference SQL (DuckDB dialect) for the files behind the revenue mart."""

from __future__ import annotations

from .serving_sql import current_rows_sql, dedup_order_sql, month_sql


def _kept_sql(service: str) -> str:
    pickup = "lpep_pickup_datetime" if service == "green" else "tpep_pickup_datetime"
    return f"""
    SELECT '{service}' AS service_type, {pickup} AS pickup_datetime, PULocationID, source_file,
           load_id, CAST(total_amount AS DECIMAL(38,9)) AS total_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup}
                                       ORDER BY {dedup_order_sql(service)}) AS rn
          FROM ({current_rows_sql(service + '_trips')}) c WHERE VendorID IS NOT NULL) d
    WHERE rn = 1"""


REVENUE_FILE_LINEAGE_SQL = f"""
WITH zones AS (SELECT * FROM zone_lookup WHERE borough <> 'Unknown')
SELECT pu.zone AS revenue_zone, {month_sql('t.pickup_datetime')} AS revenue_month, t.service_type,
       t.source_file, t.load_id,
       (SELECT max(l.file_modified_at) FROM landed_files l WHERE l.load_id = t.load_id)
         AS file_modified_at,
       count(*) AS trips, CAST(sum(t.total_amount) AS DECIMAL(38,9)) AS total_amount
FROM ({_kept_sql('green')} UNION ALL {_kept_sql('yellow')}) t
JOIN zones pu ON t.PULocationID = pu.locationid
JOIN zones dz ON t.PULocationID = dz.locationid
GROUP BY 1, 2, 3, 4, 5"""
