"""Taxi and for-hire trip analytics on Apache Spark.

Three monthly feeds are conformed to a common trip schema, audited, cleaned, enriched and stored as
a date-partitioned fact table. Reports, models, streams and a read-only query service build on it.
"""

from kerbflow.dataset import TripData, open_trips
from kerbflow.sources.warehouse import Warehouse

__all__ = ["TripData", "Warehouse", "open_trips"]
