"""Queries that run the streaming jobs over all available files in a data directory.

Each returns the table it maintains. When rerun with the same ``target``, a job resumes from its
checkpoint and reads only new files. Without a target, it starts in a new scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.fact_table import get_or_create_zones
from kerbflow.schema import FHV
from kerbflow.sources.stored_facts import read_facts
from kerbflow.sources.warehouse import Warehouse, allow_small_tasks
from kerbflow.streaming import base_runs, demand, facts
from kerbflow.streaming.sinks import run_available_now, run_stateful_available_now

# A year of data has about a thousand (service, day) state keys and two million (zone, hour) keys.
_FEW_STATE_STORES, _ZONE_HOUR_STATE_STORES = 4, 64
