"""Read BPE tokenizers in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

# Preprocessing steps of the two supported families: byte-level BPE and BPE with end-of-word markers.
BYTE_LEVEL_FAMILY = {"normalizer": [], "pre_tokenizer": ["ByteLevel"]}
END_OF_WORD_FAMILY = {
    "normalizer": ["NFC", "Replace", "Lowercase"],
    "pre_tokenizer": ["Split", "ByteLevel"],
}


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files."
        )
    return str(Path(directory) / filename)


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _splits_at_spaces(spec: dict) -> bool:
    """Check whether text on either side of a space after a word is tokenized independently."""
    first_step, *_, last_step = _get_stage_steps(spec["pre_tokenizer"]) * 2
    added_tokens_are_plain = not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in spec["added_tokens"]
    )
    splits_words = (
        first_step.get("use_regex") or first_step.get("behavior") == "Removed"
    )
    return bool(
        added_tokens_are_plain and splits_words and not last_step["add_prefix_space"]
    )


def read_tokenizer(path: str, *families: dict) -> dict:
    """Load and validate a tokenizer spec, disabling truncation, padding and post-processing.

    The spec is read on the driver and shipped with the job, so executors do not need the file.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    pipeline = {
        stage: [step["type"] for step in _get_stage_steps(spec[stage])]
        for stage in BYTE_LEVEL_FAMILY
    }
    model = spec["model"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if not (is_plain_bpe and pipeline in families and _splits_at_spaces(spec)):
        raise ValueError(
            f"The tokenizer in '{path}' is of a kind that is not supported here."
        )
    return spec | {"truncation": None, "padding": None, "post_processor": None}
