"""Synthetic skewed test data on a coarse grid, with frequent ties in distances, thresholds, timestamps and counts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward import connection_row
from tests.builders import at, dense_vector_line, record, vector


def write_skewed_folder(source: Path, target: Path, seed: int, clusters: int) -> Path:
    """Write tables to ``target`` using the schemas in ``source``. A third of the messages duplicate a single row."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_fields() -> dict:
        return {
            "protocol_type": choice(["tcp", "udp"]),
            "service": choice(
                ["http", "dns", "Z", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
            ),
            "duration": choice([0, 0, 3, 4, 8, 12]),
            "src_bytes": choice([0, 0, 3, 4, 8]),
            "label": choice([None, "normal.", "normal", "Z.", "a."]),
        }

    def random_minute() -> int:
        return choice([0, 5, 5, 10, 15, 21, 59, 60, 180, 185])

    def random_center() -> list[float]:
        return vector(choice([0, 4, 8]), choice([0, 8]))

    messages = [
        (
            i,
            choice(["edge_traffic", "lab"]),
            choice([None, "1", "2"]),
            choice([None, at(random_minute() - 1)]),
            at(random_minute()),
        )
        for i in range(160)
    ]
    messages = [(*envelope, record(**random_fields())) for envelope in messages]
    tables = {
        "traffic_messages": messages + [messages[0]] * 80 + rng.sample(messages, 10),
        "connection_history": [
            connection_row(
                i, choice([None, -1260, -1261, -2700, -9000]), **random_fields()
            )
            for i in range(90)
        ],
        "record_lines": [(i, "file", record(**random_fields())) for i in range(40)],
        "training_lines": [
            (
                i,
                choice([1, 2, 9]),
                "file",
                dense_vector_line(choice([0, 4, 8]), choice([0, 4, 8])),
            )
            for i in range(32)
        ],
        "embeddings": [
            (i, [float(choice([0, 2, 4]))] * 64, 0) for i in range(clusters + 2)
        ],
        "cluster_centers": [
            (3 * i, random_center(), choice([0.0, 2.0, 2.0])) for i in range(clusters)
        ],
        "cluster_stats_lines": [
            (i, f"{3 * choice(range(clusters))},{choice([0, 3, 4])},{choice([0, 0.5])}")
            for i in range(6)
        ],
        "model_versions": [
            (i, choice([0, 1, 2]), choice([None, at(5), at(5), at(60)]))
            for i in range(5)
        ],
        "model_clusters": [
            (version, i, random_center(), 1.0, choice([None, 3.0, 4.0]), 0.5)
            for version in range(1, 5)
            for i in range(clusters)
        ],
        "subscriptions": [
            (
                i,
                choice([1, 2]),
                choice([None, "tcp"]),
                choice([None, "dns"]),
                at(random_minute()),
                choice([None, at(random_minute())]),
            )
            for i in range(12)
        ],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(source / f"{name}.parquet")
        shuffled_rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(shuffled_rows, schema), target / f"{name}.parquet"
        )
    return target
