"""Loader for the rank files of byte-level BPE tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for these vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(
    filename: str = MULTILINGUAL_VOCAB_FILE, directory: str | None = None
) -> dict[bytes, int]:
    """Read a mapping from token to id, which is also its merge priority. Each line has a base64 token and its rank.

    `directory` defaults to the `TOKENIZER_DIR` environment variable. The file is read on the driver only.
    """
    lines = (
        (Path(directory or os.environ["TOKENIZER_DIR"]) / filename)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
