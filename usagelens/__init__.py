"""usagelens: usage analytics for editor telemetry on Apache Spark.

Raw client logs become date-partitioned fact tables, daily rollups, dashboard
query results, raw-log profiles and per-segment user forecasts, all as
DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
