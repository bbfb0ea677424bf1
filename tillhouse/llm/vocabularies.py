"""Locate the vocabulary files of public tokenizers."""

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE = "piece_bpe_32k.model"


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; executors receive its contents from the driver.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
