"""Paths to tokenizer vocabulary files."""

import os

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE_BPE = "piece_bpe_32k.model"


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the file's path in `folder` (default: TOKENIZER_DIR). Executors need no read access."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
