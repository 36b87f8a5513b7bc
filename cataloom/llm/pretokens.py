r"""Vectorized pre-tokenization for byte-level BPE.

Splits a batch of texts into words using rules on adjacent characters that are equivalent to the
standard regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample character per class: letter, number and other. The fourth class is whitespace.
_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_SAMPLES)
_UNKNOWN_CLASS = 255


class WordSplitter:
    """Finds word boundaries in UTF-8 text.

    Character classes depend on the Unicode version, so each character is classified with the
    `tokenizers` library on first use and the result is cached.
    """

    def __init__(self) -> None:
        self._classes = np.empty(0, np.uint8)

    def word_starts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of word starts over the UTF-8 bytes in `data`, plus the end position.

        A split is forced at every byte offset in `boundaries`.
        """
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = True
        chars = np.frombuffer(
            (data.tobytes().decode() + "\0").encode("utf-32-le"), np.uint32
        )
        starts = np.zeros_like(is_boundary)
        starts[is_char_start] = self._char_starts(chars, is_boundary[is_char_start])
        return starts

    def _char_starts(self, chars: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        classes = self._classify(chars)
        is_whitespace = classes == _WHITESPACE_CLASS
        ends_whitespace_run = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
        is_prefix_space = ends_whitespace_run & (chars[:-1] == ord(" "))
        starts = is_boundary.copy()
        starts[1:] |= (classes[1:] != classes[:-1]) & ~is_prefix_space
        starts[:-1] |= ends_whitespace_run

        apostrophes = np.flatnonzero(starts & (chars == ord("'")))
        for suffix in _CONTRACTIONS:
            pos = apostrophes
            for offset, letter in enumerate(suffix, 1):
                pos = pos[
                    (chars[pos + offset] == ord(letter)) & ~is_boundary[pos + offset]
                ]
            starts[pos + 1] = False
            starts[pos + 1 + len(suffix)] = True
        return starts

    def _classify(self, chars: np.ndarray) -> np.ndarray:
        n_missing = max(0, int(chars.max()) + 1 - len(self._classes))
        self._classes = np.pad(
            self._classes, (0, n_missing), constant_values=_UNKNOWN_CLASS
        )
        classes = self._classes[chars]
        unknown = np.flatnonzero(classes == _UNKNOWN_CLASS)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for char in np.flatnonzero(np.bincount(chars[unknown])):
            same_class = [
                len(pre_tokenize(sample + chr(char))) == 1 for sample in _CLASS_SAMPLES
            ]
            self._classes[char] = [*same_class, True].index(True)
        classes[unknown] = self._classes[chars[unknown]]
        return classes
