"""Check that mid-task failures, such as executor loss, do not affect learned counts or search results."""

import pytest

from strayflow.llm.neighbours import find_nearest_neighbours
from strayflow.llm.scoring import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.test_task_failures import failing


def scored(docs):
    scores = score_documents(docs, depth=1)
    return scores.selectExpr(
        "doc_id", "n_known", "train_tokens", "round(base_score, 4)", "round(score, 4)"
    )


def neighbours(docs):
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(sin(doc_id), cos(doc_id % 7)) AS embedding"
    )
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 5 = 0"))


@pytest.mark.parametrize("operator", [scored, neighbours])
def test_task_failures_do_not_change_results(spark, tmp_path, operator):
    texts = [
        f"{generate_text(120, i % 9)} {generate_text(i % 4, i)}" for i in range(24)
    ]
    documents(spark, [*texts, *EDGE_CASE_TEXTS], partitions=2).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    expected = sorted(operator(docs).collect())
    assert expected and sorted(operator(failing(docs)).collect()) == expected
