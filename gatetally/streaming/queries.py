"""End-to-end streaming jobs. Each processes all available data, stops, and returns its table.

With `output_dir`, a job resumes from its checkpoint in that warehouse. Otherwise it uses a new
warehouse in the shared directory.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatetally.defaults import LOAD_AT
from gatetally.jobs.workspace import open_workspace
from gatetally.plans.model import Model
from gatetally.plans.tickets import current_scans
from gatetally.session import cached, run_concurrently
from gatetally.sources import pages, records
from gatetally.storage.table import IdempotencyKey
from gatetally.storage.warehouse import Warehouse
from gatetally.streaming import counts, gates
from gatetally.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from gatetally.tables import landed, raw, reference
