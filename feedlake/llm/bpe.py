"""Encodes text by the byte-level vocabulary of a rank file, whatever the text holds."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of Unicode white space that the pattern's look-ahead can be too long for.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteEncoder:
    """Ids of texts; the end-of-text mark has the next free id."""

    def __init__(self, ranks_file: str):
        import tiktoken

        ranks = read_ranks(ranks_file)
        self.end_of_text = len(ranks)
        name = os.path.basename(ranks_file)
        self._split = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._whole = tiktoken.Encoding(name, pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def plain(self, text: str) -> np.ndarray:
        """Ids of a text in which the end-of-text mark is text like any other."""
        try:
            return self._split.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a run of blanks is too long for the look-ahead
            return self._around_blanks(text)

    def marked(self, text: str) -> np.ndarray:
        """Ids of a text in which the end-of-text mark stands for its own id."""
        try:
            return self._split.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            parts = [self.plain(part) for part in text.split(END_OF_TEXT)]
            mark = np.array([self.end_of_text], np.uint32)
            return np.concatenate([ids for part in parts for ids in (mark, part)][1:])

    def _around_blanks(self, text: str) -> np.ndarray:
        """The pattern takes a run of blanks as one piece, without its last one if text follows."""
        ids, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids.append(self._split.encode_to_numpy(text[start : run.start()], disallowed_special=()))
            ids.append(self._whole.encode_to_numpy(text[run.start() : end]))
            start = end
        ids.append(self._split.encode_to_numpy(text[start:], disallowed_special=()))
        return np.concatenate(ids)
