"""Generate small edge-case tables. All data, including the malformed CSV and JSON, is synthetic.

Values are sampled from short lists, so ties, boundary values and key skew (one hot key with a
third of the rows) are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from coppice.sources.catalog import MEASURES
from tests.helpers import write_tables

FEATURE_NAMES = list(MEASURES)
HEADER = ",".join(["Id", *FEATURE_NAMES, "Species"])
EXTREME_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]
LABELS = ["alvora", "brenthia", "corvella"]
EDGE_CASE_LABELS = [
    "Alvora",
    " alvora",
    "",
    "10",
    "2",
    "NA",
    "\xe9brisa",
    "e\N{COMBINING ACUTE ACCENT}brisa",
    'a,"b"\nc',
    "lone\rreturn",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{TULIP}",
    "accuracy",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.5,
    1e-7,
    1e15,
    0.1 + 0.2,
]
ENDPOINT_NAMES = [
    "main",
    "main",
    "main",
    "/main//",
    "\xa0 /main/\N{IDEOGRAPHIC SPACE}\n",
    "/ main",
    "Main",
    "lab",
    "lab",
    "gone",
    "/",
    " \t",
    "",
    None,
]
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# DST starts on this date in the test session's time zone: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)

# Synthetic test data, intentionally malformed.
EDGE_CASE_FILES = [
    None,
    "",
    BOM,
    "\n\r\n",
    HEADER,
    HEADER + "\r\n",
    "Id,Species\n1,a\n2,b",
    "id,species,x\n1,a,2",
    "Species,x\na,1",
    "Id;x;Species\n1;2;a",
    '"Id,x,Species\n1,2,a',
    'Id,x,Species\n1,2,"a\n2,3,b\n',
    'Id,x,Species\n1,2,"a""\n',
    "Id,x,Species\n1,2,a,\n2,3,b",
    "Id,x,Species\n1,2\n2,3,b",
    "Id,x,Species\n1,NA,a\n2,1.5,a",
    'Id,x,Species\n1,"N/A",a\n2,"",b',
    "Id,x,Species\n1,1,a\n2,2,a",
    "Id,x,y,Species\n1,True,1d,a\n2,fALSE,2,b",
    'Id,x,Species\n1,"5,1",a\n2,2024-01-01,b',
    "Id,x,Species\n1, -Inf ,10\n1,+infinity,2",
    "Id,Id,Species,Species\n1,2,a,3\n2,3,b,4",
    "Id,x,x,,Species\n1,,,4,a\n2,1,2,5,b",
    '\n\nId,x,Species\r\n\r\n1,.5,"a\r\n\r\nb"\r\n2,5.,a"b\r\n \r\n',
    'Id,x,Species\n""\n1,2,a',
    'Id,x,Species\n+7,1e3,"a"\n 8 ,1E-2," a"\n9223372036854775808,1e999,"a"""\n1.0,-0,\\',
    'Id,x,Species\n1,"2\n",a\n2,0x10,b\n3,\t4,c',
    "Id,x,Species\n1,1,a\rb\n2,2,a",
    "Id,flag,Species\n1,true,a\n2,,b",
    BOM + BOM + "Id,x,Species\n1,2,a\n2,3,b",
    HEADER + "\n1,1,2,3,inf,a\n2,1,2,3,4,b",
    HEADER + ",Id\n1,1,2,3,4,a,5\n2,1,2,3,4,b,6",
]

# Synthetic test data, intentionally malformed.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '{"dataframe_split":[]}',
    '{"dataframe_records":[{"a":1}]}',
    '{"Dataframe_split":{"columns":["a"],"data":[]}}',
    '{"dataframe_split":{"columns":["a"]}}',
    '{"dataframe_split":{"columns":["a"],"data":[[1]]}} x',
    '{"dataframe_split":{"columns":["a"',
    '{"dataframe_split":{"columns":["a"],"data":[[NaN]]}}',
    '{"dataframe_split":{"columns":["a"],"data":[[1],]}}',
]
EDGE_CASE_TABLES = [
    ([], []),
    ([], [[]]),
    ([], [[1]]),
    ([1], [[1]]),
    (["a", None], []),
    ([None], []),
    ("a", []),
    (["a"], None),
    (["a"], [None]),
    (["a"], [1]),
    (["a"], ["[1]"]),
    (["a"], {"0": [1]}),
    (FEATURE_NAMES, []),
    (FEATURE_NAMES[::-1], [[1, 2, 3, 4]]),
    (FEATURE_NAMES + FEATURE_NAMES[2:3], [[1, 2, 3, 4, 1]]),
    (FEATURE_NAMES, [[1, 2, 3, 4], [1], [], [1, 2, 3, 4, 5]]),
    (FEATURE_NAMES, [[None] * 4]),
    (FEATURE_NAMES, [[1, "2", 3, 4]]),
    (FEATURE_NAMES, [[True, None, 3, 4]]),
    (FEATURE_NAMES, [[[1], {"a": 1}, 3, 4.5]]),
    (FEATURE_NAMES, [[10**30, 1e-300, 2.8, 1.4]]),
    (FEATURE_NAMES[2:], [[2.7999999999999994, 0]]),
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "3",
    "{}",
    '["a"]',
    '[{"predictions":["a"]}]',
    '{"Predictions":[]}',
    '{"outer":{"predictions":[]}}',
    '{"predictions":null}',
    '{"predictions":"[1]"}',
    '{"predictions":{}}',
    '{"predictions":[NaN]}',
    '{"predictions":["a"',
    '{"predictions":["a"]} x',
    '{"predictions":["a"]}]',
    '{"predictions":["a"]},1',
    "{'predictions':['a']}",
    '{"predictions":["a",]}',
    ' {"predictions": []}\n',
]
EDGE_CASE_PREDICTIONS = [
    None,
    "",
    "null",
    "3",
    3,
    -1.5,
    1.0,
    True,
    [1, "a"],
    {"z": 0.5, "a": "\xe9"},
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, alternatives: list, probability: float = 0.15):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def skewed(self, keys: list):
        return self.mostly(self.pick(keys), keys[:1], 1 / 3)

    def ids(self, count: int) -> list[int]:
        ids = EXTREME_IDS + self.random.sample(
            range(1, 10 * count), count - len(EXTREME_IDS)
        )
        return self.random.sample(ids, count)

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.pick([0, 0, 0, 1, 7, 9]), minutes=15 * self.pick(range(9))
        )
        return (
            START
            + offset
            + timedelta(microseconds=self.mostly(0, [-1, 1, 999_999], 0.3))
        )

    def label(self) -> str:
        return self.mostly(self.pick(LABELS), EDGE_CASE_LABELS)

    def measures(self, edge_case_rate: float = 0.08) -> list[float]:
        values = [self.pick([1.0, 1.4, 2.0, 2.8, 3.5, 5.0]) for _ in FEATURE_NAMES]
        return [
            self.mostly(value, EDGE_CASE_NUMBERS, edge_case_rate) for value in values
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def training_file(self) -> str:
        column_order = self.mostly(range(6), [self.random.sample(range(6), 6)], 0.4)
        table = [HEADER.split(",")] + [
            [self.pick(["1", "2", "x"]), *map(str, self.measures(0.01)), self.label()]
            for _ in range(self.pick([2, 3, 12]))
        ]

        def format_field(text: str) -> str:
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if set(text) & set(',"\n') else self.mostly(text, [quoted])

        line_ending = self.pick(["\n", "\r\n", "\n\n"])
        lines = [
            ",".join(format_field(row[i]) for i in column_order)
            for row in table + table[-1:]
        ]
        return (
            self.mostly("", [BOM])
            + line_ending.join(lines)
            + self.pick(["", line_ending])
        )

    def csv_files(self) -> list[tuple]:
        contents = EDGE_CASE_FILES + [self.training_file() for _ in range(30)] * 2
        file_names = ["a.csv", "A.csv", "b c.csv", "../d.csv"]
        return [
            (
                file_id,
                self.skewed(["v1", "V1"]),
                self.skewed(file_names),
                self.moment(),
                content,
            )
            for file_id, content in zip(self.ids(len(contents)), contents)
        ]

    def specimens(self) -> list[tuple]:
        baseline = [1.0, 2.0, 3.0, 4.0]
        dirty_versions = ["raw", "Raw", "a/b=c %20\xf1", ""]
        rows = [
            (
                self.measures(),
                self.mostly(self.label(), [None], 0.05),
                self.skewed(dirty_versions),
            )
            for _ in range(200)
        ]
        rows += [(self.measures(0), LABELS[i % 3], "clean") for i in range(45)]
        rows += [(baseline, "alvora", "one class")] * 3 + [
            (baseline, None, "no labels")
        ]
        rows += [(baseline, label, "too small") for label in LABELS * 2]
        rows += [(baseline, label, "lone row") for label in ["lone"] + ["same"] * 11]
        rows += [
            ([math.inf, *baseline[1:]], label, "infinite") for label in LABELS[:2] * 5
        ]
        return [
            (row_id, *measures, label, version)
            for row_id, (measures, label, version) in zip(self.ids(len(rows)), rows)
        ]

    def payload(self, columns, rows) -> str:
        indent = self.pick([None, 1])
        return json.dumps(
            {"dataframe_split": {"data": rows, "columns": columns}}, indent=indent
        )

    def body(self, size: int) -> str:
        edge_case_rate = self.pick([0, 0, 0.5])
        size = max(0, size + self.mostly(0, [-1, 1]))
        predictions = [
            self.mostly(self.label(), EDGE_CASE_PREDICTIONS, edge_case_rate)
            for _ in range(size)
        ]
        return json.dumps({"meta": {"predictions": 1}, "predictions": predictions})

    def traffic(self) -> dict[str, list[tuple]]:
        request_ids = self.ids(90)
        measurements = []
        for row_id in self.ids(400):
            request_id = self.mostly(self.skewed(request_ids), [None])
            timestamps = self.mostly(self.moment(), [None]), self.moment()
            site_id = self.skewed(EXTREME_IDS)
            measurements.append(
                (row_id, site_id, request_id, *timestamps, *self.measures())
            )
        row_counts = {
            key: sum(row[2] == key for row in measurements) for key in request_ids
        }
        created_at = {key: self.moment() for key in request_ids}

        edge_case_payloads = EDGE_CASE_PAYLOADS + [
            self.payload(*table) for table in EDGE_CASE_TABLES
        ]
        payload_overrides = dict(zip(request_ids[1:], edge_case_payloads))
        requests = []
        for key in request_ids[:-5]:
            payload = self.payload(
                FEATURE_NAMES, [self.measures(0) for _ in range(row_counts[key])]
            )
            n_rows = self.mostly(row_counts[key], [-1, 0, 10, 999, 1000])
            endpoint = self.mostly(
                "main", ENDPOINT_NAMES, 0.2 if key in payload_overrides else 1
            )
            requests.append(
                (
                    key,
                    endpoint,
                    created_at[key],
                    n_rows,
                    payload_overrides.get(key, payload),
                )
            )

        calls = [(self.pick(request_ids), 200, body, None) for body in EDGE_CASE_BODIES]
        calls += [(key, 200, self.body(1), None) for key in payload_overrides]
        for _ in range(220):
            key = self.skewed(request_ids)
            edge_case_statuses = [
                None,
                199,
                299,
                300,
                400,
                401,
                403,
                404,
                429,
                500,
                502,
                503,
                503,
                503,
            ]
            status = self.mostly(200, edge_case_statuses, 1 if key % 3 == 1 else 0.2)
            error = self.mostly(None, ["timeout", "connection", "Timeout", ""])
            calls.append((key, status, self.body(row_counts[key]), error))
        replies = []
        for reply_id, (key, *reply_fields) in zip(self.ids(len(calls)), calls):
            delay = timedelta(microseconds=self.pick([0, 0, -1, 1, 1500, 59_000_000]))
            called_at = self.mostly(created_at[key] + delay, [self.moment()], 0.3)
            latency_ms = self.pick([None, 0, 7, 1000, 60_000])
            replies.append((reply_id, key, called_at, latency_ms, *reply_fields))

        measurement_ids = [row[0] for row in measurements[:150]] + [123_456_789]
        confirmations = [
            (
                row_id,
                self.skewed(measurement_ids),
                self.mostly(self.label(), [None]),
                self.moment(),
            )
            for row_id in self.ids(400)
        ]
        return {
            "measurements": measurements,
            "requests": requests,
            "replies": replies,
            "confirmations": confirmations,
        }

    def entries(self, choices: dict[str, list]) -> dict | None:
        sampled = {name: self.skewed(values) for name, values in choices.items()}
        sampled = {
            name: self.mostly(value, [None], 0.03) for name, value in sampled.items()
        }
        sampled = {
            name: value
            for name, value in sampled.items()
            if self.random.random() > 0.03
        }
        return self.mostly(sampled, [None, {}], 0.05)

    def run(self, run_id: str) -> tuple:
        features = [
            json.dumps(FEATURE_NAMES),
            json.dumps(FEATURE_NAMES, separators=(",", ":")),
            str(FEATURE_NAMES),
        ]
        params = self.entries(
            {
                "n_estimators": ["100"],
                "max_depth": ["4", "None"],
                "random_state": ["42", "7"],
                "test_size": ["0.2"] * 9
                + ["0.20", "20%", ".5", "0.0", "1.0", "0.2\n", "2e-1", ""],
                "dataset_version": ["v1", "V1", ""],
                "feature_columns": features,
                "train_rows": ["8"],
                "test_rows": ["2"],
                "class_count": ["3"],
                "Extra": ["a", "b"],
            }
        )
        tags = self.entries(
            {
                "model_type": ["forest"],
                "dataset": ["v1"],
                "project_version": ["1"],
                "author": ["", "someone"],
                "purpose": ["test"],
                "primary_metric": [
                    "test_f1_weighted",
                    "test_accuracy",
                    "Test_accuracy",
                ],
            }
        )
        scores = [0.5, 0.75, 0.9, 1.0, 0.0, -0.0, 0.1 + 0.2, 0.3, math.nan, math.inf]
        names = ["accuracy", "precision_weighted", "recall_weighted", "f1_weighted"]
        metrics = self.entries(
            {f"{s}_{name}": scores for s in ("train", "test") for name in names}
        )
        experiment = self.skewed(["main", "Main", "new ", "", "/a/b"])
        status = self.mostly("FINISHED", ["RUNNING", "FAILED", "KILLED"])
        path = self.mostly("somewhere", [None])
        return (
            run_id,
            experiment,
            None,
            status,
            self.moment(),
            None,
            path,
            params,
            tags,
            metrics,
        )

    def tracking(self, specimen_ids: list[int]) -> dict[str, list[tuple]]:
        run_ids = [f"r{i}" for i in range(150)] + ["R1", "", "../up", "\N{TULIP}"]
        updates = [
            (
                update_id,
                self.skewed(run_ids[::10] + ["unknown"]),
                self.moment(),
                self.pick(["param", "tag", "metric"] * 3 + ["Param"]),
                self.skewed(
                    ["max_depth", "author", "test_accuracy", "Author", "", "a:b"]
                ),
                self.pick(["4", "x", "", None]),
                self.pick([0.5, math.nan, math.inf, None]),
            )
            for update_id in self.ids(300)
        ]
        eval_run_ids = run_ids[:1] + run_ids[-12:] + ["unknown"]
        keys = {
            (self.skewed(eval_run_ids), self.pick(specimen_ids[:60] + [-5]))
            for _ in range(400)
        }
        keys |= {(run_id, specimen_ids[0]) for run_id in run_ids}
        predictions = []
        for run_id, specimen_id in sorted(keys):
            label = self.label()
            prediction = self.mostly(label, [None, "never true", *LABELS], 0.5)
            split = self.pick(["train", "test", "test"])
            predictions.append((run_id, specimen_id, split, label, prediction))
        return {
            "runs": [self.run(run_id) for run_id in run_ids],
            "run_updates": self.with_copies(updates),
            "run_predictions": self.with_copies(predictions),
            "experiments": [
                (2**63 - 1, "main", "there", START),
                (0, "unused", None, START),
            ],
        }

    def tree(self, feature_count: int, class_count: int) -> list[dict]:
        """Generate a decision tree with children in arbitrary order and frequent ties in leaves."""
        nodes = [{}]
        for _ in range(self.pick([0, 1, 4, 9])):
            leaf = self.pick([node for node in nodes if not node])
            left, right = self.random.sample([len(nodes), len(nodes) + 1], 2)
            threshold = self.pick([0.0, 1.4, 2.0, 2.8, 3.0])
            feature = self.pick(range(feature_count))
            leaf.update(
                feature=feature, threshold=threshold, left_node=left, right_node=right
            )
            nodes += [{}, {}]
        for node in nodes:
            counts = [1] + [self.pick([0, 1, 2]) for _ in range(class_count - 1)]
            node["counts"] = self.random.sample(counts, class_count)
        return nodes

    def registry(self) -> dict[str, list[tuple]]:
        next_day = START + timedelta(days=1)
        models = [
            (-3, "r1", FEATURE_NAMES, LABELS, "main", START + timedelta(minutes=15)),
            (4, "r2", FEATURE_NAMES[2:], LABELS[:2], "main", next_day),
            (5, "r3", FEATURE_NAMES, ["", *LABELS], "main", next_day),
            (6, "no such run", FEATURE_NAMES[::-1], LABELS, "lab", next_day),
            (7, "r4", FEATURE_NAMES[:1], LABELS[:1], "lab", None),
            (8, "r5", FEATURE_NAMES, LABELS, "idle", START),
            (
                2**40,
                "../up",
                [FEATURE_NAMES[3], FEATURE_NAMES[0], FEATURE_NAMES[2]],
                LABELS,
                None,
                next_day,
            ),
        ]
        trees = [
            (model_id, tree_no, self.tree(len(signature), len(classes)))
            for model_id, _, signature, classes, *_ in models
            for tree_no in reversed(range(self.pick([1, 3, 6])))
        ]
        return {
            "models": models,
            "model_trees": [(i, *tree) for i, tree in enumerate(trees)],
        }

    def embeddings(self) -> list[tuple]:
        invalid = [None, [], [0.5] * 63, [0.5] * 65] + [
            [0.5] * 63 + [x] for x in EDGE_CASE_NUMBERS[:3]
        ]
        valid = [[self.random.random() for _ in range(64)] for _ in range(60)]
        return [
            (vec_id, vector, self.mostly(self.pick([2, 10, -1]), [None, 99], 0.05))
            for vec_id, vector in zip(self.ids(len(invalid + valid)), invalid + valid)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _TableGenerator(seed)
    specimens = generator.specimens()
    return write_tables(
        output_dir,
        csv_files=generator.csv_files(),
        specimens=generator.with_copies(specimens),
        embeddings=generator.embeddings(),
        **{
            name: generator.with_copies(rows)
            for name, rows in generator.traffic().items()
        },
        **generator.tracking([row[0] for row in specimens]),
        **generator.registry(),
    )
