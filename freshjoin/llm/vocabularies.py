"""Locate and read the vocabulary files of public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` under `TOKENIZER_DIR` if `path` is None.

    The content is broadcast from the driver, so executors do not need a copy of the file.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"pass the path of {default_name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    return Path(path).read_bytes()
