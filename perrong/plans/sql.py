"""SQL fragments shared by the SQL statements of the jobs' answers."""

# Newest row per departure key over all stops.
NEWEST_PER_KEY = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY operator, line, destination, scheduled ORDER BY ingest_seq DESC) AS rn
    FROM departure_log)
  WHERE rn = 1)
"""

# Newest row per stop and departure key, rows without stop left out.
NEWEST_PER_STOP_KEY = """
newest_stop AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY stop_id, operator, line, destination, scheduled
      ORDER BY ingest_seq DESC) AS rn
    FROM departure_log WHERE stop_id IS NOT NULL)
  WHERE rn = 1)
"""
