"""Reference SQL (DuckDB dialect) for the data checks."""

from __future__ import annotations

from .serving_sql import STAGED_GREEN_SQL, STAGED_YELLOW_SQL

_STAGED_BOTH = f"""
  SELECT taxitype, tripid, pickup_locationid, dropoff_locationid, payment_type
  FROM ({STAGED_GREEN_SQL}) g
  UNION ALL
  SELECT taxitype, tripid, pickup_locationid, dropoff_locationid, payment_type
  FROM ({STAGED_YELLOW_SQL}) y"""


def _staged_checks(table: str, staged: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, 'tripid' AS column_name, 'unique' AS check_name,
           'warn' AS severity,
           (SELECT count(*) FROM (SELECT tripid FROM ({staged}) s WHERE tripid IS NOT NULL
                                  GROUP BY tripid HAVING count(*) > 1) u) AS failures
    UNION ALL
    SELECT '{table}', 'tripid', 'not_null', 'warn',
           (SELECT count(*) FROM ({staged}) s WHERE tripid IS NULL)
    UNION ALL
    SELECT '{table}', 'pickup_locationid', 'relationships', 'warn',
           (SELECT count(*) FROM ({staged}) s WHERE pickup_locationid IS NOT NULL
              AND pickup_locationid NOT IN (SELECT locationid FROM zone_lookup
                                            WHERE locationid IS NOT NULL))
    UNION ALL
    SELECT '{table}', 'dropoff_locationid', 'relationships', 'warn',
           (SELECT count(*) FROM ({staged}) s WHERE dropoff_locationid IS NOT NULL
              AND dropoff_locationid NOT IN (SELECT locationid FROM zone_lookup
                                             WHERE locationid IS NOT NULL))
    UNION ALL
    SELECT '{table}', 'payment_type', 'accepted_values', 'warn',
           (SELECT count(DISTINCT payment_type) FROM ({staged}) s
            WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))"""


QUALITY_REPORT_SQL = f"""
SELECT table_name, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
  {_staged_checks('staged_green', STAGED_GREEN_SQL)}
  UNION ALL
  {_staged_checks('staged_yellow', STAGED_YELLOW_SQL)}
  UNION ALL
  SELECT 'zone_lookup', 'locationid', 'unique', 'error',
         (SELECT count(*) FROM (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL
                                GROUP BY locationid HAVING count(*) > 1) u)
) c"""

CHECK_ZONE_RELATIONSHIP_SQL = f"""
WITH staged AS ({_STAGED_BOTH})
SELECT taxitype, tripid, 'pickup' AS role, pickup_locationid AS locationid FROM staged
WHERE pickup_locationid IS NOT NULL
  AND pickup_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)
UNION ALL
SELECT taxitype, tripid, 'dropoff', dropoff_locationid FROM staged
WHERE dropoff_locationid IS NOT NULL
  AND dropoff_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)"""

CHECK_PAYMENT_TYPE_VALUES_SQL = f"""
SELECT taxitype, payment_type, count(*) AS row_count
FROM ({_STAGED_BOTH}) s
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY 1, 2"""

CHECK_SEED_UNIQUE_SQL = """
SELECT CAST(locationid AS BIGINT) AS locationid, count(*) AS row_count,
       count(DISTINCT (borough, zone, service_zone)) = 1 AS identical
FROM zone_lookup WHERE locationid IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""
