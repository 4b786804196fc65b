"""Queries that update the model online from the live traffic it classifies, one UTC hour per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.functions import verdicts
from strayflow.functions.clock import HOUR, window_start
from strayflow.functions.numeric import zero_below_floor
from strayflow.model import NOISE_FLOOR, ClusterModel, Decay
from strayflow.operators.bounded import lookup_join
from strayflow.plans.inputs import Inputs, create_model_store, create_output_folder
from strayflow.storage.model_store import ModelStore
from strayflow.streaming.running import NO_DELAY_TRIGGER

_MULTIPLIER = 2.0


def _read_batch_history(store: ModelStore) -> DataFrame:
    return (
        store.history()
        .dropna(subset="batch_id")
        .select("*", _batch_start("first_received_at"))
    )


def _batch_start(time_col: str) -> Column:
    return window_start(time_col, HOUR).alias("batch_start")
