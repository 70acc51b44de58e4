r"""Pre-tokenization: split texts into pre-tokens that byte-level BPE encodes independently.

The pre-tokens are the matches of the regex commonly used to train byte-level vocabularies,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed by vectorized comparison of adjacent characters, which is several times faster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opslake.llm.kernels import lengths_to_offsets, map_code_points

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _SPACE, _OTHER, _END = range(5)
# Surrogates never occur in UTF-8 text, so one is safe to use as an end-of-text sentinel.
_END_SENTINEL = "\ud800"


def pretokenize(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pre-tokens of all texts in order, and each text's offset into that array."""
    decoded = [text.decode(errors="replace") for text in texts]
    delimited = _END_SENTINEL.join([*decoded, ""]).encode("utf-32-le", "surrogatepass")
    code_points = np.frombuffer(delimited, "<u4").astype(np.intp)
    (char_class,) = map_code_points(code_points, _classify_character)

    is_start = np.append(True, char_class[1:] != char_class[:-1])
    is_last_space = (
        (char_class[:-1] == _SPACE) & is_start[1:] & (char_class[1:] != _END)
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    data = np.frombuffer("".join(decoded).encode(), np.uint8)
    char_offsets = np.flatnonzero(is_start[char_class != _END])
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[char_offsets]
    buffers = map(
        pa.py_buffer, [np.append(byte_offsets, len(data)).astype(np.int32), data]
    )
    pretokens = pa.Array.from_buffers(pa.binary(), len(byte_offsets), [None, *buffers])
    return pretokens, np.searchsorted(
        char_offsets, lengths_to_offsets([len(text) for text in decoded])
    )


def _classify_character(character: str) -> int:
    if character == _END_SENTINEL:
        return _END
    # Python treats these four control characters as whitespace, but Unicode does not.
    if character.isspace() and character not in "\x1c\x1d\x1e\x1f":
        return _SPACE
    # Arrow's letter and number tables cover a newer Unicode version than Python's.
    if character.isalpha() or pc.utf8_is_alpha(character).as_py():
        return _LETTER
    return _NUMBER if pc.utf8_is_numeric(character).as_py() else _OTHER
