"""A recovery drill to verify, on a deployment's storage, that a mid-batch failure causes no data loss or duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from strayflow.sinks.batches import Batch, DetectorOutput
from strayflow.sources.model_choice import ModelChoice
from strayflow.streaming.detector import start_detector
from strayflow.streaming.running import AVAILABLE_NOW


class FaultInjectionSink:
    """A sink that fails the query once, on the first batch whose ID is at least ``first_batch``."""

    def __init__(self, first_batch: int = 0) -> None:
        self._first_batch = first_batch
        self.happened = False

    def write(self, batch: Batch) -> None:
        if batch.batch_id >= self._first_batch and not self.happened:
            self.happened = True
            raise InterruptedError(f"planned stop in batch {batch.batch_id}")

    @contextmanager
    def expected(self) -> Iterator[None]:
        """Suppress a query failure if the fault has been injected; otherwise re-raise it."""
        try:
            yield
        except StreamingQueryException:
            if not self.happened:
                raise


def run_recovery_drill(
    messages_df: DataFrame, model: ModelChoice, output: DetectorOutput
) -> None:
    """Score the first batch, fail the second between publishing and archiving, then restart and run to completion."""
    fault_sink = FaultInjectionSink(first_batch=1)

    def run_detector() -> None:
        sinks = [output.outbox, fault_sink, output.archive]
        start_detector(
            messages_df, model, sinks, output.checkpoint, trigger=AVAILABLE_NOW
        ).awaitTermination()

    with fault_sink.expected():
        run_detector()
    run_detector()
