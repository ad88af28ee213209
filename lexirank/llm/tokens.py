"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of this kind split a text before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_SPACES = re.compile(r"\s\s")
#: Runs of white space that are too long for a pattern with look-ahead; the characters are those of Unicode.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = re.compile(f"(?<![{_WHITE}])[{_WHITE}]{{10000,}}")


class ByteTokenizer:
    """Encodes texts with the ranks of a ``.tiktoken`` file; special tokens' strings are ordinary text."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.size = len(ranks)
        self.dtype = np.dtype("<u2" if max(ranks.values()) < 1 << 16 else "<u4")
        make = lambda name, pattern: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._any = make("any", _WORDS + r"|\s+(?!\S)|\s+")
        # Without two white-space characters in a row the look-ahead, half of the work, decides nothing.
        self._single = make("single", _WORDS + r"|\s")
        self._run = make("run", r"\s+")

    def encode(self, text: str) -> np.ndarray:
        if not _SPACES.search(text):
            return np.array(self._single.encode_ordinary(text), self.dtype)
        ids, start = [], 0
        for run in _LONG_RUN.finditer(text):
            # The last character of a run belongs to the word that follows.
            end = run.end() - (run.end() < len(text))
            ids += self._any.encode_ordinary(text[start : run.start()]) + self._run.encode_ordinary(text[run.start() : end])
            start = end
        return np.array(ids + self._any.encode_ordinary(text[start:]), self.dtype)
