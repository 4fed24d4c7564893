"""leadtime: forecast and sensor-reading analytics on Spark.

Turns overlapping forecast runs into clean series (one row per centred time bucket),
answers next-hours, range, latest-reading and this-time-tomorrow queries for every
station in one job, answers whole tables of logged service calls, loads and merges raw
files, and verifies forecasts against sensor readings.
"""

__version__ = "0.1.0"
