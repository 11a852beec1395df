"""Token ids of texts under a byte-level byte-pair vocabulary.

A tokenizers file gives the vocabulary, whose ids follow the order of its merges. tiktoken applies
it, with the same ids at a fraction of the time.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: What such a vocabulary joins: endings after an apostrophe, letters, digits, other signs, and white space.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A long run of white space is one part, without its last character if text follows. tiktoken's search can't go back so far.
_SPACE = "[\t-\r \x85\xa0  -     　]"
LONG_RUN = 10_000
_LONG_SPACE = re.compile(rf"((?<!{_SPACE}){_SPACE}{{{LONG_RUN},}}(?:(?={_SPACE})|$))")
_TWO_SPACES = re.compile(_SPACE * 2)
#: Bytes that are printable characters stand for themselves in the vocabulary, the others for characters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class BytePairs:
    """Encodes texts; ``sizes`` holds the number of bytes of each id."""

    def __init__(self, tokenizer_json: str) -> None:
        stored = json.loads(tokenizer_json)
        signs = {chr(BYTE_SIGNS.get(b, b)): b for b in range(256)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(map(signs.__getitem__, piece)): k for piece, k in stored["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("stored", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else "(?!)()")
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for piece, k in [*ranks.items(), *((name.encode(), k) for name, k in special.items())]:
            self.sizes[k] = len(piece)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a text; the strings of special tokens get their own ids, or are plain text if ``special`` is false."""
        parts = self.special.split(text) if special else [text]
        return np.concatenate([self.encoding.encode_to_numpy(part, allowed_special="all") if k % 2 else self._plain(part)
                               for k, part in enumerate(parts)]) if len(parts) > 1 else self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        # A long run covers two neighbours of every so many characters.
        if len(text) < LONG_RUN or not _TWO_SPACES.search(text[::LONG_RUN // 2]):
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        return np.concatenate([np.array(self.encoding._encode_single_piece(part), np.uint32) if k % 2
                               else self.encoding.encode_to_numpy(part, disallowed_special=())
                               for k, part in enumerate(_LONG_SPACE.split(text))])
