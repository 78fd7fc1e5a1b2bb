"""Token ids of a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: The vocabulary's split pattern and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """One encoder per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The text's ids as unsigned 32-bit numbers; null counts as empty.

    The special token's name in a text is that token.
    """
    return np.asarray(encoding.encode_to_numpy(text or "", allowed_special="all"), "<u4")
