"""Read tokenizer vocabulary files on the driver for distribution to executors."""

import os
from pathlib import Path

_MAX_FILE_BYTES = 64 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file as bytes. Relative paths are resolved against `TOKENIZER_DIR`, if set."""
    vocab_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if vocab_path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{vocab_path} is too large to send to every task")
    return vocab_path.read_bytes()
