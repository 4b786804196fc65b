"""Datasets for end-to-end query tests: a source dataset with edge-case rows added, and one with no traffic.

All added rows are synthetic, including the deliberately malformed lines.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strayflow import layout
from tests.builders import at, dense_vector_line, record, vector

NAN, INF = float("nan"), float("inf")
GROWING_TABLES = (
    "traffic_messages",
    "connection_history",
    "record_lines",
    "training_lines",
    "embeddings",
)
FIXED_TABLES = (
    "cluster_centers",
    "cluster_stats_lines",
    "model_versions",
    "model_clusters",
)
FIXED_TABLES += ("subscriptions", "training_deliveries")

EDGE_CASE_NAMES = [
    " ",
    "(x))",
    '"',
    "a\\",
    "a/b=c%20",
    "*",
    "NULL",
    "nul\0byte",
    "tab\there",
    "next\x85line\N{LINE SEPARATOR}",
    "\N{BYTE ORDER MARK}",
    "\N{GRINNING FACE}",
    "long" * 200,
]
GOOD_RECORDS = [
    *(record(service=name, duration=7) for name in EDGE_CASE_NAMES),
    *(record(protocol_type=name, label=name + ".") for name in EDGE_CASE_NAMES),
    record(protocol_type="a.b", service="c", src_bytes=50_000),
    record(protocol_type="a", service="b.c", src_bytes=50_000),
    record(
        duration="-0",
        src_bytes="+3.",
        dst_bytes=".5",
        hot=" 12 ",
        urgent="5.0E-15",
        land="01",
    ),
    record(
        duration="1e-999",
        src_bytes="0" * 400 + "1",
        serror_rate="7.5",
        rerror_rate="-0.25",
    ),
    record(src_bytes=2**40, dst_bytes=-15.5),
    " \t" + record(label="normal.") + " \r\n",
]
BAD_RECORDS = [
    None,
    "",
    " \r\n",
    ",",
    "," * 40,
    record() + ",",
    record(label="a,b"),
    record().rpartition(",")[0],
    record() + "\n" + record(),
    record(service="ht\rtp"),
    record(service=""),
    record(src_bytes="abc", hot=""),
    "\N{BYTE ORDER MARK}" + record(),
    record() + "\x0b",
    record() + "\N{LINE SEPARATOR}",
    *(
        record(dst_bytes=text)
        for text in (
            "NaN",
            "inf",
            "Infinity",
            "1e999",
            "9" * 400,
            "0x1F",
            "7d",
            "1_0",
            ".",
            "+",
            "1e",
            "1 2",
            " ",
        )
    ),
    record(hot="\t1"),
    record(hot="\N{ARABIC-INDIC DIGIT ONE}"),
]
GOOD_VECTORS = [
    dense_vector_line(".5", "1.", " +2 ", "-3e2"),
    "\t" + dense_vector_line(4) + "\r\n",
    "(38,[],[])",
    "( 38 , [ ] , [ ] )",
    "(38,[0, 007 ,37],[1, 2.5 ,-3])",
]
BAD_VECTORS = [
    None,
    "",
    "[]",
    "[1,2]",
    dense_vector_line()[1:-1],
    dense_vector_line()[:-1] + ",0]",
    dense_vector_line("NaN"),
    dense_vector_line("1e999"),
    dense_vector_line("1 2"),
    dense_vector_line(""),
    dense_vector_line() + "\n" + dense_vector_line(),
    dense_vector_line() + "\r" + dense_vector_line(),
    "\N{BYTE ORDER MARK}" + dense_vector_line(),
    "(37,[0],[1])",
    "(38,[38],[1])",
    "(38,[99999999999999999999999],[1])",
    "(38,[2,1],[1,1])",
    "(38,[1,1],[1,1])",
    "(38,[-1],[1])",
    "(38,[1.0],[1])",
    "(38,[1],[])",
    "(38,[],[1])",
    "(38,[1],[1e999])",
]


def write_edge_case_folder(source: Path, target: Path) -> Path:
    rows_by_table = _edge_case_rows()
    for name in GROWING_TABLES + FIXED_TABLES:
        source_table = pq.read_table(source / f"{name}.parquet")
        rows = [
            dict(zip(source_table.column_names, row, strict=True))
            for row in rows_by_table[name]
        ]
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target / f"{name}.parquet",
        )
    return target


def write_empty_folder(source: Path, target: Path, emptied=GROWING_TABLES) -> Path:
    for name in GROWING_TABLES + FIXED_TABLES:
        source_table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            source_table[:0] if name in emptied else source_table,
            target / f"{name}.parquet",
        )
    return target


def connection_row(record_id, minute=-1000, **fields) -> tuple:
    """Build a ``connection_history`` row. Features default to 0 unless overridden in ``fields``."""
    string_defaults = {
        "protocol_type": "tcp",
        "service": "http",
        "flag": "SF",
        "label": "normal.",
    }
    values = dict.fromkeys(layout.LABELLED_FIELDS, 0) | string_defaults | fields
    return record_id, None if minute is None else at(minute), *values.values()


def _edge_case_rows() -> dict[str, list[tuple]]:
    lines = GOOD_RECORDS + BAD_RECORDS
    producers = [None, "", "1", " 1"]
    messages = [
        (-i, "edge_traffic", producers[i % 4], at(5 * i - 1), at(5 * i), line)
        for i, line in enumerate(lines)
    ]
    outlier_record = record(protocol_type="icmp", service="echo", duration=90_000)
    messages += [
        (i, "Edge_traffic ", None, None, at(5 * i), outlier_record) for i in range(1, 6)
    ]
    messages += [
        (2**63 - 1, "core_traffic", "7", at(-40_000_000), at(10), outlier_record),
        *messages[:5],
        *messages[-3:],
    ]
    history_overrides = [
        {"src_bytes": 10**12, "dst_bytes": -15},
        {
            "serror_rate": 0.125,
            "rerror_rate": -0.001,
            "same_srv_rate": 2.675,
            "diff_srv_rate": -0.005,
        },
        {
            "serror_rate": -0.0,
            "rerror_rate": 0.995,
            "same_srv_rate": 1e-300,
            "diff_srv_rate": 1234.5,
        },
        {"serror_rate": NAN},
        {"serror_rate": -INF},
        {"land": None},
        {"minute": None},
        {"minute": -40_000_000},
        {"protocol_type": None, "label": "probe."},
        {"protocol_type": None, "service": None},
        *(
            {"service": name, "label": name}
            for name in [*EDGE_CASE_NAMES[:7], "", "a,b", "a\n", "a\r"]
        ),
    ]
    stats_lines = [
        "-0,1.5,2",
        " 5 , 1e1 , -3 \r",
        "9007199254740991,1,1",
        "9007199254740992,1,1",
        "-1,1,1",
    ]
    stats_lines += ["7,1,1,", "7,1,1e999", "7,1\n,1", "1e1,70,0"]
    vector_lines = GOOD_VECTORS + BAD_VECTORS
    return {
        "traffic_messages": messages,
        "record_lines": [
            (-i, ["", "a/b=c"][i % 2], line) for i, line in enumerate(lines)
        ],
        "connection_history": [
            connection_row(-i, **fields) for i, fields in enumerate(history_overrides)
        ],
        "training_lines": [
            (-i, [-3, 7][i % 2], ["", "_a/b=c"][i % 3 % 2], line)
            for i, line in enumerate(vector_lines)
        ],
        "training_deliveries": [(99, None)],
        "embeddings": [
            (-1, None, 0),
            (-2, [1.0], 0),
            (-3, [NAN] * 64, 0),
            (-4, [None] * 64, 0),
        ],
        "cluster_centers": [
            (-5, vector(90_000.5), 1.0),
            (2**40, vector(7), 3.0),
            (200, [1.0, 2.0], 1.0),
            (201, vector(NAN), 1.0),
            (202, [None, *vector()[1:]], 1.0),
            (203, vector(), -1.0),
            (204, vector(), NAN),
        ],
        "cluster_stats_lines": [(1000 + i, line) for i, line in enumerate(stats_lines)],
        "model_versions": [(0, 0, at(5)), (-1, 0, at(100))],
        "model_clusters": [
            (-1, 0, vector(), 1.0, 500.0, 10.0),
            (5, 500, vector(7), 1.0, -1.0, NAN),
            (5, 501, [0.0], 1.0, 1.0, 1.0),
            (77, 0, vector(), 1.0, 1.0, 1.0),
        ],
        "subscriptions": [
            (-1, -1, None, None, at(5), at(10)),
            (-2, -1, "tcp", None, at(5), None),
            (-3, -1, None, "*", at(0), None),
            (-4, -2, "a.b", "c", at(0), None),
            (-5, -3, "tcp", "http", at(10), at(10)),
        ],
    }
