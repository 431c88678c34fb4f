"""Convert texts to templates: lowercased words with typed slots for substitutable values.

"Ana runs 5 km" and "Li Wei runs twelve miles" both become ``NAME runs NUMBER UNIT``. Punctuation is
dropped, and adjacent slots of the same type are merged, so ``1,200.50`` is one number. Gendered
pronouns change along with names, so they are all normalized to the same token.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillroll.llm.characters import (
    CHAR_CLASS_TABLE,
    CharClass,
    chained,
    differs_from_previous,
    to_code_points,
    hash_spans,
)
from tillroll.llm.hash_filter import HashFilter

# Token kinds. Kinds >= ``FIRST_SLOT`` are slots, whose values can differ between question variants.
LITERAL, PRONOUN, NUMBER, UNIT, NAME = range(5)
FIRST_SLOT = NUMBER

# Gendered English pronouns.
PRONOUNS = "he him his himself she her hers herself".split()

# English number words, and the ordinal suffixes that follow digits.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth
""".split()
ORDINAL_SUFFIXES = "st nd rd th".split()

# Units of length, area, mass, volume, time, currency, etc. Regular units are pluralized with "s".
_REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    hectare milligram gram kilogram kilo ton tonne ounce pound milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year cent dollar euro rupee peso
    degree watt volt joule calorie byte
""".split()
_OTHER_UNITS = """
    mm cm m km inch inches ft foot feet yd mi mg g kg oz lb lbs ml l gal ms s sec min h hr hrs
    usd eur gbp yen yuan pence percent mph kph kw kwh kcal kb mb gb tb celsius fahrenheit kelvin
""".split()
UNIT_WORDS = [*_REGULAR_UNITS, *[f"{unit}s" for unit in _REGULAR_UNITS], *_OTHER_UNITS]

# Lookup tables by code point: the case-folded character and its category (0 for separators).
_CASEFOLD_TABLE = np.array(
    [ord(chr(code_point).casefold()[0]) for code_point in range(len(CHAR_CLASS_TABLE))],
    np.uint16,
)
_CHAR_CATEGORIES = np.select(
    [
        np.isin(
            CHAR_CLASS_TABLE, [CharClass.LOWER, CharClass.UPPER, CharClass.CASELESS]
        ),
        np.isin(CHAR_CLASS_TABLE, [CharClass.DIGIT, CharClass.IDEOGRAPH]),
    ],
    [np.uint8(CharClass.LOWER), CHAR_CLASS_TABLE],
).astype(np.uint8)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts as flat arrays, with each text's offsets in ``bounds``."""

    hashes: np.ndarray
    initials: np.ndarray  # Character class of each word's first character.
    bounds: np.ndarray


class Template(NamedTuple):
    """The tokens of a batch of texts as flat arrays, with each text's offsets in ``bounds``."""

    kinds: np.ndarray
    values: np.ndarray  # Hash of the words in each token.
    words: np.ndarray  # Number of words in each token.
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, tokenized: TokenizedTexts) -> "Template":
        """Build a template with no slots, treating every word as a literal."""
        kinds = np.full(len(tokenized.hashes), LITERAL, np.uint8)
        return cls(
            kinds, tokenized.hashes, np.ones(len(kinds), np.int64), tokenized.bounds
        )

    def symbols(self) -> np.ndarray:
        """Return each token's comparison key: the word hash for literals, otherwise the kind."""
        return np.where(self.kinds == LITERAL, self.values, self.kinds)

    def windows(self, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length with its token n-gram hashes, ignoring slot values."""
        symbols = self.symbols()
        hashes, hashed_length = symbols, 1
        for length in sorted(lengths):
            for shift in range(hashed_length, length):
                hashes = chained(hashes[:-1], symbols[shift:])
            hashed_length = length
            yield length, hashes


def tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    """Split texts into letter runs, digit runs and single ideographs (NFKC, case-folded)."""
    decoded = [
        unicodedata.normalize("NFKC", raw.decode(errors="replace")) for raw in texts
    ]
    code_points, bounds = to_code_points([text.replace("ß", "ss") for text in decoded])
    code_points = np.minimum(code_points, len(CHAR_CLASS_TABLE) - 1, dtype=np.intp)
    categories = _CHAR_CATEGORIES[code_points]
    run_offsets = np.flatnonzero(
        differs_from_previous(categories) | (categories == CharClass.IDEOGRAPH)
    )
    word_runs = np.flatnonzero(categories[run_offsets])
    starts = run_offsets[word_runs]
    ends = run_offsets[word_runs + 1]
    hashes = hash_spans(_CASEFOLD_TABLE[code_points], starts, ends)
    return TokenizedTexts(
        hashes, CHAR_CLASS_TABLE[code_points[starts]], np.searchsorted(starts, bounds)
    )


_PRONOUN_HASHES, _NUMBER_HASHES, _ENDING_HASHES, _UNIT_HASHES = (
    tokenize([" ".join(words).encode()]).hashes
    for words in (PRONOUNS, NUMBER_WORDS, ORDINAL_SUFFIXES, UNIT_WORDS)
)


@dataclass(frozen=True)
class Lexicon:
    """A benchmark's vocabulary: all words (``known``) and those seen uncapitalised (``ordinary``).

    A word is treated as a name if it is not in ``ordinary`` and is capitalised in either the input
    or the benchmark. A copied item therefore keeps its template regardless of casing or position
    in a sentence.
    """

    known: HashFilter
    ordinary: HashFilter

    def template(self, tokenized: TokenizedTexts) -> Template:
        hashes, initials, bounds = tokenized
        is_text_start = np.zeros(len(hashes) + 1, bool)
        is_text_start[bounds] = True

        def match_next_word(
            indices: np.ndarray, target_hashes: np.ndarray
        ) -> np.ndarray:
            next_idx = indices[~is_text_start[indices + 1]] + 1
            return next_idx[np.isin(hashes[next_idx], target_hashes)]

        kinds = np.full(len(hashes), LITERAL, np.uint8)
        candidate_idx = np.flatnonzero(~self.ordinary.holds(hashes))
        kinds[
            candidate_idx[
                (initials[candidate_idx] == CharClass.UPPER)
                | self.known.holds(hashes[candidate_idx])
            ]
        ] = NAME
        kinds[np.isin(hashes, _PRONOUN_HASHES)] = PRONOUN
        number_idx = np.flatnonzero(
            (initials == CharClass.DIGIT) | np.isin(hashes, _NUMBER_HASHES)
        )
        quantity_idx = np.append(
            number_idx, match_next_word(number_idx, _ENDING_HASHES)
        )
        kinds[quantity_idx] = NUMBER
        # A unit follows a number and can span two words, e.g. "km/h".
        for _ in range(2):
            quantity_idx = match_next_word(quantity_idx, _UNIT_HASHES)
            kinds[quantity_idx] = UNIT

        token_starts = np.flatnonzero(
            (kinds < FIRST_SLOT) | differs_from_previous(kinds) | is_text_start[:-1]
        )
        token_offsets = np.append(token_starts, len(hashes))
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        values = np.diff(prefix_sums[token_offsets])
        return Template(
            kinds[token_starts],
            values,
            np.diff(token_offsets),
            np.searchsorted(token_starts, bounds),
        )
