"""Resolve vocabulary file paths for published tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the `TOKENIZER_DIR` environment variable).

    Only the driver reads the file. Executors receive the tokenizer as a broadcast variable the size
    of the vocabulary.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)
