"""Canonicalise texts into templates, with typed slots in place of numbers, names and units.

A token is a run of letters, a number including inner periods and commas, a currency, percent or
degree sign, or a single character of a script written without spaces. All other characters are
delimiters. Case is ignored except when detecting names: a name is a word in which only the first
letter is uppercase, unless it is a common word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opslake.llm import kernels

WORD, NUMBER, NAME, UNIT = range(4)

WINDOWS_SCHEMA = "array<struct<hash: bigint, start: int, width: int, length: int, slots: array<bigint>>>"

# Numbers that are commonly spelled out in questions.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion half dozen twice
""".split()

# Units of length, mass, volume, time, speed, money and proportion. Names also match with a plural s.
UNIT_SYMBOLS = (
    "mm cm km ft mg kg lb lbs oz ml mph kph usd eur % ° $ € £ ¥ feet inches".split()
)
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    gram kilogram ounce pound ton liter litre gallon cup second minute hour day week month year
    cent dollar euro percent degree
""".split()
# Single letters that count as units only directly after a number.
UNIT_LETTERS = "m g l s h".split()

# Words that often start a sentence, so capitalisation does not make them names.
COMMON_WORDS = """
    a an the this that these those each every all some i you he she it we they his her their there
    how what when where which who why if then and but or so after before at by for from in of on to
    with is are was were do does did can will find given calculate let suppose
""".split()

_OTHER, _LETTER, _DIGIT, _SINGLE = range(4)
_CLASS_SHIFT, _CAPITAL = 24, 1 << 23


class TokenBatch(NamedTuple):
    """Tokenized texts: each token's hashed ``value`` and ``kind``, plus per-text ``offsets``."""

    value: np.ndarray
    kind: np.ndarray
    offsets: np.ndarray


class Canonicaliser:
    """Converts texts into hashed token windows.

    Each window is emitted verbatim. If it has a slot and at least ``min_words`` plain words, it is
    also emitted as a template, with slot values replaced by their types.
    """

    def __init__(self, min_words: int) -> None:
        self._min_words = min_words
        units = UNIT_SYMBOLS + UNIT_NAMES + [f"{name}s" for name in UNIT_NAMES]
        vocab = {NUMBER: NUMBER_WORDS, UNIT: units, WORD: COMMON_WORDS}
        self._kinds = np.repeat(
            list(vocab), [len(words) for words in vocab.values()]
        ).astype(np.uint8)
        self._known = pa.array(
            _hash_words([word for words in vocab.values() for word in words])
        )
        self._unit_letters = _hash_words(UNIT_LETTERS)

    def tokens(self, texts: list[bytes]) -> TokenBatch:
        """Tokenize and classify all texts, concatenating their tokens in input order."""
        value, kind, offsets = _tokenize(texts)
        vocab_idx = pc.index_in(value, self._known).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(vocab_idx >= 0)
        kind[in_vocab] = self._kinds[vocab_idx[in_vocab]]
        after_number = np.setdiff1d(np.flatnonzero(kind == NUMBER) + 1, offsets)
        kind[after_number[np.isin(value[after_number], self._unit_letters)]] = UNIT
        return TokenBatch(value, kind, offsets)

    def windows(
        self,
        texts: list[bytes],
        widths: Sequence[int],
        bitmap: np.ndarray | None = None,
    ) -> pa.ListArray:
        """Return each text's windows of the given widths, conforming to ``WINDOWS_SCHEMA``.

        ``start`` is the index of the window's first token and ``length`` is the text's token count.
        ``slots`` holds a template window's slot values in order, each with its kind in the two
        lowest bits. If a bitmap is given, only windows whose hash modulo the bitmap size maps to a
        set bit are returned.
        """
        value, kind, offsets = self.tokens(texts)
        is_slot = kind != WORD
        slots_before = kernels.lengths_to_offsets(is_slot)
        chunks = []
        for is_template, symbols in enumerate([value, np.where(is_slot, kind, value)]):
            hashes = np.zeros(len(symbols) + 1, np.uint64)
            for width in range(1, max(widths) + 1):
                hashes = hashes[:-1]
                hashes += symbols[width - 1 :]
                hashes *= np.uint64(kernels.GOLDEN_RATIO_64)
                if width not in widths:
                    continue
                start = (
                    np.arange(len(hashes))
                    if bitmap is None
                    else _probe_bitmap(bitmap, hashes)
                )
                text_idx = np.searchsorted(offsets, start, "right") - 1
                n_slots = (
                    slots_before[start + width] - slots_before[start]
                ) * is_template
                keep = start + width <= offsets[text_idx + 1]
                if is_template:
                    keep &= (n_slots > 0) & (width - n_slots >= self._min_words)
                columns = (
                    text_idx,
                    start,
                    np.full_like(start, width),
                    n_slots,
                    hashes[start].view("i8"),
                )
                chunks.append(np.stack(columns)[:, keep])

        table = np.hstack(chunks)
        text_idx, start, width, n_slots, hashes = table[
            :, np.argsort(table[0], kind="stable")
        ]
        slot_values = (value[is_slot] << np.uint64(2) | kind[is_slot]).view(np.int64)
        slot_offsets = kernels.lengths_to_offsets(n_slots)
        slot_idx = np.repeat(
            slots_before[start] - slot_offsets[:-1], n_slots
        ) + np.arange(slot_offsets[-1])
        fields = {
            "hash": hashes,
            "start": start - offsets[text_idx],
            "width": width,
            "length": np.diff(offsets)[text_idx],
            "slots": kernels.to_list_array(slot_offsets, slot_values[slot_idx]),
        }
        windows = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return kernels.to_list_array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), windows
        )


def _probe_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_idx = hashes.view(np.int64) & (8 * len(bitmap) - 1)
    return np.flatnonzero(
        bitmap.take(bit_idx >> 3) >> (bit_idx.astype(np.uint8) & 7) & 1
    )


def _encode_character(character: str) -> int:
    """Pack the character's class, uppercase flag and lowercase code point into an integer."""
    category = unicodedata.category(character)
    is_wide = category == "Lo" and unicodedata.east_asian_width(character) == "W"
    if is_wide or category == "Sc" or character in "%°":
        char_class = _SINGLE
    elif category[0] in "LMN":
        char_class = _DIGIT if category[0] == "N" else _LETTER
    else:
        return _OTHER
    folded = character.upper().lower() if len(character.upper()) == 1 else character
    return char_class << _CLASS_SHIFT | _CAPITAL * character.isupper() | ord(folded[0])


def _tokenize(texts: list[bytes]) -> TokenBatch:
    """Tokenize texts, classifying tokens by character class and case only."""
    code_points, offsets = kernels.to_code_points(texts)
    (encoded,) = kernels.map_code_points(code_points, _encode_character)
    char_class = (encoded >> _CLASS_SHIFT).astype(np.uint8)
    between_digits = (
        np.flatnonzero((char_class[:-2] == _DIGIT) & (char_class[2:] == _DIGIT)) + 1
    )
    char_class[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = _DIGIT

    is_boundary = (char_class[1:] != char_class[:-1]) | (char_class[1:] == _SINGLE)
    starts = np.flatnonzero(is_boundary & (char_class[1:] != _OTHER)) + 1
    kind = np.where(char_class[starts] == _DIGIT, NUMBER, WORD).astype(np.uint8)
    capitals = np.flatnonzero(encoded & _CAPITAL != 0)
    token_idx = np.searchsorted(starts, capitals, "right") - 1
    is_initial = (starts[token_idx] == capitals) & (char_class[capitals + 1] == _LETTER)
    kind[np.setdiff1d(token_idx[is_initial], token_idx[~is_initial])] = NAME
    value = kernels.hash_segments(encoded & (_CAPITAL - 1), starts)
    return TokenBatch(value, kind, np.searchsorted(starts, offsets))


def _hash_words(words: list[str]) -> np.ndarray:
    return _tokenize([word.encode() for word in words]).value
