"""Read the vocabulary files of public tokenizers."""

import os
from pathlib import Path

# Cap the file size because vocabularies are broadcast. The largest public ones are about a tenth of this limit.
MAX_FILE_BYTES = 64 * 1024 * 1024


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver, resolving relative paths against `$TOKENIZER_DIR`."""
    file_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file_path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file_path} is too large for a tokenizer's vocabulary.")
    return file_path.read_bytes()
