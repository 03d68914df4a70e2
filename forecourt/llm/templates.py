"""Tokenization of texts into templates, with numbers, units and names replaced by typed slots."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from forecourt.llm.arrays import (
    first_occurrence_indices_by_row,
    hash_spans,
    mix64,
    parent_indices,
)
from forecourt.llm.texts import ACCENT, DIGIT, UPPER, Characters

# Token kinds. All except LITERAL become placeholders; for kinds >= NUMBER, the slot values are also checked.
LITERAL, PRONOUN, NUMBER, UNIT, NAME = range(5)
_NO_TOKEN = -1

_UNIT_SYMBOLS = "%$€£¥°"
# Case-insensitive English vocabulary by token kind. The LITERAL words often start a sentence but are not names.
_VOCABULARY = {
    LITERAL: """a after all an and are as at before but by can did do does each every find for from given how
        if in is it no not of on or since so suppose that the then there these they this to we what when where
        which while who why with you""",
    PRONOUN: "he her hers herself him himself his she",
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
        thousand million billion dozen""",
    UNIT: "mm cm m km ft feet inches mg g kg lb oz ml l s min h mph",
}
# Units that are also matched with a plural -s suffix.
_UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    gram kilogram ton ounce pound liter litre cup gallon second minute hour day week month year cent dollar
    euro yen rupee degree percent"""


class Tokens(NamedTuple):
    """A tokenized batch of texts: hashes of the lowercased tokens, their kinds and the token count per text."""

    values: np.ndarray
    kinds: np.ndarray
    sizes: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes with each non-literal token replaced by the placeholder for its kind."""
        return np.where(
            self.kinds == LITERAL, self.values, mix64(np.arange(NAME + 1))[self.kinds]
        )

    def ties(self) -> np.ndarray:
        """Return each slot's distance back to the first slot with the same value in its text; 0 for other tokens."""
        slots = np.flatnonzero(self.kinds >= NUMBER)
        distances = np.zeros(len(self.kinds), np.int32)
        distances[slots] = (
            slots
            - slots[
                first_occurrence_indices_by_row(
                    self.values[slots], parent_indices(self.sizes)[slots]
                )
            ]
        )
        return distances


def _find_token_spans(characters: Characters) -> tuple[np.ndarray, ...]:
    """Return the start, end, kind and hash of each run of letters, digits (with separators) or unit symbols."""
    is_numeric = characters.kinds == DIGIT
    is_numeric[1:-1] |= (
        is_numeric[:-2] & is_numeric[2:] & characters.among(".,:/")[1:-1]
    )
    kinds = np.where(characters.kinds >= ACCENT, np.int8(LITERAL), np.int8(_NO_TOKEN))
    kinds[is_numeric] = NUMBER
    kinds[characters.among(_UNIT_SYMBOLS)] = UNIT
    boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    token_indices = np.flatnonzero(kinds[boundaries] != _NO_TOKEN)
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    uint16_bytes = characters.lower.astype(np.uint16).view(np.uint8)
    return starts, ends, kinds[starts], hash_spans(uint16_bytes, 2 * starts, 2 * ends)


class TemplateTokenizer:
    """Splits texts into tokens whose hashes ignore case, punctuation and whitespace."""

    def __init__(self):
        vocabulary = {
            word: kind for kind, words in _VOCABULARY.items() for word in words.split()
        }
        vocabulary |= {
            name + suffix: UNIT for name in _UNIT_NAMES.split() for suffix in ("", "s")
        }
        self._listed = pd.Index(_find_token_spans(Characters(list(vocabulary)))[-1])
        self._kinds = np.array([*vocabulary.values(), _NO_TOKEN], np.int8)

    def read(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokenize the texts and return both their verbatim tokens and their template tokens.

        A capitalised out-of-vocabulary word is treated as a name, and a unit word is only recognised after a
        number. A multi-word name or number is merged into one slot.
        """
        characters = Characters(texts)
        starts, ends, kinds, hashes = _find_token_spans(characters)
        offsets = np.searchsorted(starts, characters.offsets)
        verbatim = Tokens(
            hashes, np.full(len(hashes), LITERAL, np.int8), np.diff(offsets)
        )

        vocab_kinds = self._kinds[self._listed.get_indexer(hashes)]
        is_adjacent = starts - np.append(-2, ends)[:-1] <= 1
        is_capitalised = (characters.kinds[starts] == UPPER) & (
            characters.kinds[ends - 1] != UPPER
        )
        kinds[is_capitalised & (vocab_kinds == _NO_TOKEN)] = NAME
        kinds[vocab_kinds == PRONOUN] = PRONOUN
        kinds[vocab_kinds == NUMBER] = NUMBER
        kinds[(vocab_kinds == UNIT) & is_adjacent & (np.roll(kinds, 1) == NUMBER)] = (
            UNIT
        )
        group_starts = np.flatnonzero(
            ~(is_adjacent & (kinds >= NUMBER) & (kinds == np.roll(kinds, 1)))
        )
        sizes = np.diff(np.searchsorted(group_starts, offsets))
        return verbatim, Tokens(
            np.add.reduceat(hashes, group_starts), kinds[group_starts], sizes
        )
