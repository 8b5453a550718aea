"""Model registry: one champion record per model family, the decision history, and saved models."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from riskframe.ml.model import RiskModel
from riskframe.operators.versions import get_latest_versions
from riskframe.runtime import create_small_df
from riskframe.sources.store import TableStore
from riskframe.sources.tables import SCHEMAS
