"""In-process stub endpoints for running scoring jobs without network access."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain, compress
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.operators.forest import Forest
from coppice.serving.protocol import Call, Endpoint, Reply

PETAL_NAMES = ("PetalLengthCm", "PetalWidthCm")
THROTTLE_CYCLE = 5

# Typical petal length of each species ``petal_rule`` predicts, and the first species' taxon ID.
SPECIES = {"alvora": 2.2, "brenthia": 3.5, "corvella": 4.9}
FIRST_TAXON_ID = 9_007_199_254_740_993

Petals = list[tuple[float, float]]


def _table(call: Call) -> tuple[list[str], list[list]]:
    table = json.loads(call.payload)["dataframe_split"]
    return table["columns"], table["data"]


def _success_reply(predictions: list) -> Reply:
    return Reply(200, json.dumps({"predictions": predictions}))


def _error_reply(status: int, message: str) -> Reply:
    return Reply(status, json.dumps({"message": message}))


def _all_numbers(rows: list[list]) -> bool:
    return set(map(type, chain.from_iterable(rows))) <= {int, float}


def _class_id(length: float, width: float) -> int:
    return 0 if length < 2.8 else 1 if width < 1.4 else 2


def _encode_by_class(petals: Petals, class_outputs: Iterable[object]) -> list[str]:
    encoded = list(map(json.dumps, class_outputs))
    return [encoded[_class_id(length, width)] for length, width in petals]


def _predict_class_ids(petals: Petals) -> list[str]:
    return _encode_by_class(petals, range(len(SPECIES)))


def _predict_species(petals: Petals) -> list[str]:
    return _encode_by_class(petals, SPECIES)


def _predict_probabilities(petals: Petals) -> list[str]:
    lengths = np.array([length for length, _ in petals], dtype=float)
    class_scores = [1 / (1 + np.abs(lengths - typical)) for typical in SPECIES.values()]
    totals = np.array(
        list(map(sum, zip(*(scores.tolist() for scores in class_scores))))
    )
    probs = [pa.array(scores / totals).cast(pa.string()) for scores in class_scores]
    encoded = pc.binary_join_element_wise(
        "[", pc.binary_join_element_wise(*probs, ", "), "]", ""
    )
    return encoded.to_numpy(zero_copy_only=False).tolist()


def _predict_taxa(petals: Petals) -> list[str]:
    taxa = enumerate(SPECIES, FIRST_TAXON_ID)
    return _encode_by_class(
        petals, [{"label": label, "taxon_id": taxon_id} for taxon_id, label in taxa]
    )


def petal_rule(
    call: Call,
    numbers_only: bool = False,
    predict: Callable[[Petals], list[str]] = _predict_species,
) -> Reply:
    """Predict one of three species from petal length and width, or null if either is missing.

    ``predict`` receives all complete (length, width) pairs and returns a JSON string for each.
    """
    columns, rows = _table(call)
    if any(columns.count(name) != 1 for name in PETAL_NAMES):
        return _error_reply(400, f"The columns must hold each of {PETAL_NAMES} once.")
    if numbers_only and not _all_numbers(rows):
        return _error_reply(400, "Every cell must be a number.")
    petals = list(map(itemgetter(*map(columns.index, PETAL_NAMES)), rows))
    complete_mask = [
        length is not None and width is not None for length, width in petals
    ]
    predictions = iter(predict(list(compress(petals, complete_mask))))
    encoded = [
        next(predictions) if is_complete else "null" for is_complete in complete_mask
    ]
    return Reply(200, '{"predictions": [' + ", ".join(encoded) + "]}")


strict_petal_rule: Endpoint = partial(petal_rule, numbers_only=True)
petal_class_ids: Endpoint = partial(petal_rule, predict=_predict_class_ids)
petal_probabilities: Endpoint = partial(petal_rule, predict=_predict_probabilities)
petal_taxa: Endpoint = partial(petal_rule, predict=_predict_taxa)


def throttled(endpoint: Endpoint) -> Endpoint:
    """Simulate throttling: return HTTP 429 for up to four attempts, based on the row count."""

    def call_with_throttling(call: Call) -> Reply:
        _, rows = _table(call)
        if call.attempt <= len(rows) % THROTTLE_CYCLE:
            return _error_reply(429, "Too many requests.")
        return endpoint(call)

    return call_with_throttling


def make_forest_endpoint(forest: Forest) -> Endpoint:
    """Create an endpoint that serves ``forest`` and enforces its signature like a model server."""

    def handle_request(call: Call) -> Reply:
        columns, rows = _table(call)
        if tuple(columns) != forest.signature or any(
            len(row) != len(columns) for row in rows
        ):
            return _error_reply(
                400, f"The model takes exactly {list(forest.signature)}."
            )
        features = np.array(rows if _all_numbers(rows) else np.nan, dtype=float)
        if not np.isfinite(features).all():
            return _error_reply(400, "Every cell must be a finite number.")
        return _success_reply(
            forest.predict(features.reshape(len(rows), len(columns))).tolist()
        )

    return handle_request
