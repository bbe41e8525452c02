"""Locate the vocabulary files of pretrained tokenizers."""

import os
from pathlib import Path

from ordertide.errors import MissingInputError


def tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Resolve ``filename`` in ``directory``, falling back to ``$TOKENIZER_DIR`` if none is given.

    Only the driver reads the file; tasks receive its contents.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    path = Path(directory, filename)
    if not path.is_file():
        raise MissingInputError(f"tokenizer not found at {path}")
    return path
