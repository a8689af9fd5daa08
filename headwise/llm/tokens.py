"""Token ids of texts by a public byte-level vocabulary, inside tasks."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same without the look-ahead, which only matters after two white spaces.
PLAIN = PATTERN.replace(r"|\s+(?!\S)", "")
_TWO_SPACES = re.compile(r"\s\s")
#: White space as the patterns see it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: What the look-ahead takes of a long run: all of it, but for one character before text.
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{1000,}}(?=[{_SPACE}][^{_SPACE}]|\Z)")


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names.

    The file is read where this is called and travels to the tasks with the
    function that uses it: a vocabulary never grows with the data.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encodings(content: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    ranks = parse_ranks(content)
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                 for name, pattern in (("full", PATTERN), ("plain", PLAIN)))


def token_ids(text: str | None, ranks: bytes) -> np.ndarray:
    """Ids of a text; null counts as empty, names of special tokens as text."""
    if not text:
        return np.empty(0, np.uint32)
    full, plain = _encodings(ranks)
    if not _TWO_SPACES.search(text):
        return np.array(plain.encode_ordinary(text), np.uint32)
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):  # the look-ahead would try each of its characters
        ids += full.encode_ordinary(text[start:run.start()]) + plain.encode_ordinary(run.group())
        start = run.end()
    return np.array(ids + full.encode_ordinary(text[start:]), np.uint32)
