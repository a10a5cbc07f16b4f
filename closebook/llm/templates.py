"""Convert text to templates, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from closebook.llm.bloom import probe_keys
from closebook.llm.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

WINDOWS_SCHEMA = """array<struct<
    key: bigint, place: int, start: int, end: int, kinds: array<tinyint>, fills: array<bigint>>>"""

# Character classes. A word is a run of letters, a run of digits, or a single symbol or ideograph.
_GAP, _LETTER, _DIGIT, _SINGLE = range(4)
_UNIT_SYMBOLS = "$€£¥%°"
_LETTER_PLACES = 64

NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice double triple
    first third fourth fifth sixth seventh eighth ninth tenth quarter""".split()
)

# Treated as part of the number when they follow digits.
ORDINAL_SUFFIXES = "st nd rd th"

# Swapping a name can change its pronouns, so normalise them to one gender.
PRONOUNS = {
    "she": "he",
    "her": "his",
    "hers": "his",
    "him": "his",
    "herself": "himself",
}

# Units of currency, time, length, mass, volume, etc. Plurals formed with "s" also match.
UNITS = frozenset(
    """$ € £ ¥ % ° dollar cent euro yen rupee peso franc usd eur gbp percent
    second sec minute min hour hr day week month year decade
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard yd mile acre hectare mph kph knot
    mg kg milligram gram kilogram ton tonne ounce oz pound lb
    ml milliliter liter millilitre litre gallon quart pint cup teaspoon tablespoon
    degree celsius fahrenheit kelvin joule calorie kcal watt kw kwh volt ampere ohm newton hertz hz
    byte kb mb gb tb""".split()
)

# Common sentence-initial words, which are not classified as names even when capitalised.
SENTENCE_STARTERS = frozenset(
    """a after all an and are as assume at before but by calculate can compute consider determine
    did do does during each every explain find for from given he her his how however if in is it its
    last let my next no not now of on or our she since so solve some suppose that the their then
    there these they this those to today was we were what when where which while who why will with
    write yesterday you your
    das der die ein eine er es sie und wenn wie
    combien dans de elle et il la le les quel quelle si un une
    cuál cuánto cuántos el en las los para por qué una y""".split()
)


class TokenKind(IntEnum):
    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


class _Tokens(NamedTuple):
    """Token kinds, content hashes (``fills``) and boundaries as word offsets (``bounds``)."""

    kinds: np.ndarray
    fills: np.ndarray
    bounds: np.ndarray


class _Lexicon:
    """Splits, hashes and classifies words in a few vectorised passes over a text's code points."""

    def __init__(self):
        characters = [chr(code_point) for code_point in range(0xFFFF)]
        # The last entry covers all characters outside the Basic Multilingual Plane.
        self.classes = np.array([*map(_character_class, characters), _GAP], np.int8)
        self.is_upper = np.array([*map(str.isupper, characters), False])
        case_folded = [ord(character.upper()[0].lower()[0]) for character in characters]
        self.values = _random_odd(0x10000, seed=1)[[*case_folded, 0xFFFF]]
        self.place_weights = _random_odd(_LETTER_PLACES, seed=2)

        plurals = {f"{unit}s" for unit in UNITS if unit.isalpha()}
        non_names = SENTENCE_STARTERS | PRONOUNS.keys()
        vocab = {
            TokenKind.WORD: non_names,
            TokenKind.UNIT: UNITS | plurals,
            TokenKind.NUMBER: NUMBER_WORDS,
        }
        kinds = {
            key: kind for kind in vocab for key in self._words(" ".join(vocab[kind]))[0]
        }
        self.listed_keys = np.array(sorted(kinds))
        self.listed_kinds = np.array([kinds[key] for key in self.listed_keys], np.int8)
        canonical_keys = dict(
            self._words(" ".join(pair))[0] for pair in PRONOUNS.items()
        )
        self.listed_readings = np.array(
            [canonical_keys.get(key, key) for key in self.listed_keys]
        )
        self.endings = self._words(ORDINAL_SUFFIXES)[0]

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hash and kind. Hashes ignore case and pronoun gender."""
        keys, kinds = self._words(text)
        if len(
            after_digits := 1 + np.flatnonzero(kinds[:-1] == TokenKind.NUMBER.value)
        ):
            is_ordinal_suffix = (keys[after_digits, None] == self.endings).any(axis=1)
            kinds[after_digits[is_ordinal_suffix]] = TokenKind.NUMBER.value
        vocab_indices = np.searchsorted(self.listed_keys[:-1], keys)
        in_vocab = self.listed_keys[vocab_indices] == keys
        matches = vocab_indices[in_vocab]
        keys[in_vocab], kinds[in_vocab] = (
            self.listed_readings[matches],
            self.listed_kinds[matches],
        )
        return keys, kinds

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hash and the kind inferred from its characters alone."""
        normalised = unicodedata.normalize("NFKC", text).replace("ß", "ss")
        code_points = np.frombuffer(
            f" {normalised} ".encode("utf-32-le"), np.int32
        ).astype(np.intp)
        classes = self.classes.take(code_points, mode="clip")
        run_starts = 1 + np.flatnonzero(
            (classes[1:] != classes[:-1]) | (classes[1:] == _SINGLE)
        )
        bounds = np.concatenate([[0], run_starts, [len(code_points)]])
        positions = np.arange(len(code_points)) - np.repeat(
            bounds[:-1], bounds[1:] - bounds[:-1]
        )
        terms = self.values.take(code_points, mode="clip")
        terms *= self.place_weights[positions & _LETTER_PLACES - 1]
        is_word = classes[run_starts] != _GAP
        starts = run_starts[is_word]
        ends = bounds[2:][is_word]
        prefix_sums = terms.cumsum()
        first_upper, second_upper = (
            self.is_upper.take(code_points[starts + i], mode="clip") for i in (0, 1)
        )
        kinds = np.zeros(len(starts), np.int8)
        kinds[first_upper & ~second_upper & (ends - starts > 1)] = TokenKind.NAME.value
        kinds[classes[starts] == _DIGIT] = TokenKind.NUMBER.value
        return prefix_sums[ends - 1] - prefix_sums[starts - 1], kinds


class WindowHasher:
    """Hashes sliding windows of ``size`` tokens, ignoring case and punctuation.

    Each text is tokenized twice. In the literal form every word is a token, which detects copies
    with different capitalisation. In the template form each run of numbers, names or units becomes
    one placeholder. Templates are also windowed at ``short_sizes``, the lengths of items shorter
    than a full window. If a Bloom filter is given, windows that do not match it are dropped.
    """

    def __init__(
        self,
        size: int,
        bloom: np.ndarray | None = None,
        short_sizes: Sequence[int] = (),
    ):
        self.size = size
        self.bloom = bloom
        self.short_sizes = short_sizes
        self.weights = _random_odd(size, seed=3)
        self.lexicon = _Lexicon()

    def __call__(self, text: str) -> list[tuple]:
        literal, template = self._readings(text)
        windows = self._windows(literal, self.size, least_slots=0)
        for size in (self.size, *self.short_sizes):
            windows += self._windows(template, size, least_slots=1)
        return windows

    def of_item(self, text: str, least_fixed: int) -> list[tuple]:
        """Return an item's windows. A template shorter than ``size`` forms a single window.

        Items with fewer than ``least_fixed`` non-placeholder words are only matched literally.
        """
        literal, template = self._readings(text)
        windows = self._windows(literal, self.size, least_slots=0)
        if (
            windows
            and np.count_nonzero(template.kinds == TokenKind.WORD.value) >= least_fixed
        ):
            windows += self._windows(
                template, min(self.size, len(template.kinds)), least_slots=1
            )
        return windows

    def _readings(self, text: str) -> tuple[_Tokens, _Tokens]:
        hashes, kinds = self.lexicon.read(text)
        literal = _Tokens(np.zeros_like(kinds), hashes, np.arange(len(hashes) + 1))
        return literal, (
            _build_template_tokens(kinds, hashes) if len(hashes) else literal
        )

    def _windows(self, tokens: _Tokens, size: int, least_slots: int) -> list[tuple]:
        kinds, hashes, bounds = tokens
        if len(kinds) < size:
            return []
        symbols = np.where(kinds, kinds, hashes)
        keys = np.correlate(symbols ^ symbols >> 32, self.weights[:size])
        starts = (
            np.arange(len(keys)) if self.bloom is None else probe_keys(self.bloom, keys)
        )
        if not len(starts):
            return []
        spans = starts[:, None] + np.arange(size)
        spans = spans[np.count_nonzero(kinds[spans], axis=1) >= least_slots]
        starts, ends = spans[:, 0], spans[:, -1] + 1
        fields = (
            keys[starts],
            starts,
            bounds[starts],
            bounds[ends],
            kinds[spans],
            hashes[spans],
        )
        return list(zip(*(field.tolist() for field in fields)))


def _build_template_tokens(kinds: np.ndarray, hashes: np.ndarray) -> _Tokens:
    is_boundary = np.ones(len(kinds) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] == TokenKind.WORD.value) | (kinds[1:] != kinds[:-1])
    bounds = np.flatnonzero(is_boundary)
    return _Tokens(kinds[bounds[:-1]], np.add.reduceat(hashes, bounds[:-1]), bounds)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    is_ideograph = category == "Lo" and unicodedata.east_asian_width(character) == "W"
    if is_ideograph or character in _UNIT_SYMBOLS:
        return _SINGLE
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _GAP)


def _random_odd(count: int, seed: int) -> np.ndarray:
    return np.frombuffer(np.random.RandomState(seed).bytes(8 * count), "<i8") | 1
