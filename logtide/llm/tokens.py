"""Token ids of whole texts by a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

BYTE_LEVEL = "byte_bpe_50k.tiktoken"
# How the vocabulary cuts a text before merging, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Longer texts may hold runs of white space that the faster library cannot split.
LONG_TEXT = 200_000


class Encoder:
    """Text to ids with the rank file at ``path``; the special token's own string is read as that token.

    Very long texts are encoded with the same vocabulary in its other form, a
    ``.json`` file beside the rank file, by a slower library that takes a run of any length.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.special = {END_OF_TEXT: len(ranks)}
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special
        )

        self.other_form, self.for_long_texts = os.path.splitext(path)[0] + ".json", None

    def __call__(self, text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            self.for_long_texts = self.for_long_texts or Tokenizer.from_file(self.other_form)
            return np.array(self.for_long_texts.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if END_OF_TEXT in text:
            ids = self.encoding.encode(text, allowed_special=set(self.special))
        else:
            ids = self.encoding.encode_ordinary(text)
        return np.array(ids, dtype="<u4")
