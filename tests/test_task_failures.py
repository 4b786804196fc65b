"""Tests that task retries, such as after executor loss, do not change results."""

import numpy as np
import pytest
from pyspark import TaskContext

from strayflow.jobs.export import deliver_training_set, export_augmented
from strayflow.jobs.verdicts import classify_lines
from strayflow.operators.kmeans import refit
from strayflow.operators.sampling import resample
from strayflow.plans.inputs import Inputs
from tests.builders import collect_sorted_rows


def reliable(rows):
    return rows


def failing(rows):
    """Return the same rows, but fail each task's first attempt after it yields its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned loss")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def classify(inputs, source, folder):
    return classify_lines(
        source(inputs.read("record_lines")), inputs.deployed_model(), folder
    ).accepted


def augment(inputs, source, folder):
    return inputs.spark.read.text(
        export_augmented(source(inputs.read("record_lines")), folder, 2, seed=1).chunks
    )


def draw(inputs, source, folder):
    return resample(source(inputs.read("record_lines")), "line_id", 300, seed=1)


@pytest.mark.parametrize("job", [classify, augment, draw])
def test_task_retries_do_not_change_job_output(spark, awkward_data, tmp_path, job):
    inputs = Inputs(spark, awkward_data)
    expected = collect_sorted_rows(job(inputs, reliable, str(tmp_path / "reliable")))
    assert (
        expected
        and collect_sorted_rows(job(inputs, failing, str(tmp_path / "failing")))
        == expected
    )


def test_refit_does_not_double_count_vectors_on_task_retry(spark, awkward_data):
    inputs = Inputs(spark, awkward_data)
    expected, actual = (
        refit(source(inputs.history_vectors()), inputs.centers(), 2)
        for source in (reliable, failing)
    )
    assert actual.weights.tolist() == expected.weights.tolist()
    np.testing.assert_allclose(actual.centers, expected.centers)
