"""Abuse detection features based on lexicon matches, weighted by their context."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from foldspar.functions.matrices import pack_rows
from foldspar.llm import arrays
from foldspar.llm.lexicon import Trie
from foldspar.llm.words import WordCache, WordSpans

CONTEXT_WORDS = 5
# Outside the context window, a quotation needs both marks, at most this many characters apart.
MAX_QUOTATION_LENGTH = 600

# Cues for direct address and for reported speech or mentions of a word, with accents stripped.
SECOND_PERSON_WORDS = set(
    "you your youre yourself u ur bist dein deine dich toi vous eres usted".split()
)
REPORTING_WORDS = set(
    "said says wrote writes called calling quote quoted quotes word term slur insult alleged sagte "
    "schrieb nannte wort zitat dit ecrit traite mot citation dijo escribio llamo palabra".split()
)
# Leetspeak substitutions. Symbols are only substituted in the middle of a word.
LEET_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i", "*": "*", "#": "*"}
# Cyrillic and Greek homoglyphs of Latin letters, and invisible characters.
HOMOGLYPHS = str.maketrans("аеіорсѕухαιορυ", "aeiopcsyxaiopu")
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
QUOTATION_MARKS = "\"'“”„‘’«»‹›"

_EDIT_DISCOUNT = 0.8
_ADDRESSED, _REPORTED, _QUOTED = 2.0, 0.5, 0.15
_MAX_REPEATS = 3
_STRETCHED = re.compile(r"(.)\1\1+")
_LATIN = re.compile("[a-z]")
_CODE_UNIT_DTYPE = np.dtype("<u2")
_WORD_FEATURES_DTYPE = np.dtype(
    [("weight", "f4"), ("term", "i4"), ("addresses", "?"), ("reports", "?")]
)


@dataclass(frozen=True)
class Lexicon:
    """Abusive ``terms`` and an allowlist of ``ordinary`` words never treated as misspelt terms."""

    terms: tuple[str, ...]
    ordinary: frozenset[str] = frozenset()


@dataclass(frozen=True)
class NormalisedWords:
    """The words of a batch, lowercased, with accents stripped and leetspeak decoded."""

    places: WordSpans
    spellings: pa.Array
    units: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> NormalisedWords:
        for char in INVISIBLE_CHARS:
            texts = [text.replace(char, "") for text in texts]
        encoded = [f" {text} ".encode("utf-16-le") for text in texts]
        units = np.frombuffer(b"".join(encoded), _CODE_UNIT_DTYPE)
        letter_table, symbol_table = _build_normalisation_tables()
        folded = letter_table.take(units)
        inner = 1 + np.flatnonzero((units[1:-1] <= ord("@")) & (units[1:-1] > ord(" ")))
        inner = inner[
            (folded[inner - 1] > 0) & (folded[inner] == 0) & (folded[inner + 1] > 0)
        ]
        folded[inner] = symbol_table[units[inner]]
        is_letter = folded > 0
        text_offsets = arrays.lengths_to_offsets([len(raw) // 2 for raw in encoded])
        spans = WordSpans.find(is_letter, text_offsets)
        offsets = arrays.lengths_to_offsets(spans.stop - spans.start)
        tokens = arrays.to_binary_array(folded[is_letter], offsets)
        return cls(spans, tokens, units, text_offsets)

    @staticmethod
    def decode(tokens: pa.Array) -> list[str]:
        return [
            token.decode("utf-16-le") for token in tokens.to_numpy(zero_copy_only=False)
        ]


def fold(term: str) -> str:
    """Normalise a single word to the form used in the lexicon."""
    words = NormalisedWords.decode(NormalisedWords.of([term]).spellings)
    if len(words) != 1:
        raise ValueError(f"a term must be one word, not {term!r}")
    return words[0]


def extract_abuse_features(lexicon: Lexicon, texts: list[str]) -> np.ndarray:
    """Return each text's total and length-normalised match weight, both log-scaled.

    A match is downweighted for each edit, inside quotation marks or a ``>`` quoted line, and near
    a reporting word. It is upweighted near a second-person word. Each term's contribution is
    capped at ``_MAX_REPEATS`` times its highest match weight.
    """
    words = NormalisedWords.of(texts)
    features = arrays.flat(
        _word_feature_cache(lexicon)(words.spellings), _WORD_FEATURES_DTYPE
    )[0]
    hits = np.flatnonzero(features["weight"])
    row = words.places.offsets.searchsorted(hits, "right") - 1
    weight = features["weight"][hits] * _context_weights(words, features, hits, row)

    keys, group_ids = np.unique(row << 32 | features["term"][hits], return_inverse=True)
    max_weight = np.zeros(len(keys))
    np.maximum.at(max_weight, group_ids, weight)
    per_term = np.minimum(
        np.bincount(group_ids, weight, len(keys)), _MAX_REPEATS * max_weight
    )
    total = np.bincount(keys >> 32, per_term, len(texts))
    return np.log1p(np.column_stack([total, 100 * total / (words.places.counts + 20)]))


def _context_weights(
    words: NormalisedWords, features: np.ndarray, hits: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Return a weight multiplier for each match, based on its context window."""
    spans, radius = words.places, CONTEXT_WORDS
    unclipped = hits[:, None] + np.arange(-radius, radius + 1)
    window = unclipped.clip(spans.offsets[row, None], spans.offsets[row + 1, None] - 1)

    def is_quote_mark(positions: np.ndarray, direction: int) -> np.ndarray:
        """Detect quotation marks; one with a letter next to it in ``direction`` is an apostrophe."""
        adjacent = _build_normalisation_tables()[0][
            words.units.take(positions + direction, mode="clip")
        ]
        return np.isin(words.units[positions], [*map(ord, QUOTATION_MARKS)]) & (
            adjacent == 0
        )

    stop = spans.stop[window]
    stop += np.isin(words.units[stop], [*map(ord, ".,!?")])
    opens = is_quote_mark(spans.start[window] - 1, -1) & (window == unclipped)
    closes = is_quote_mark(stop, 1) & (window == unclipped)
    is_open = opens[:, : radius + 1].sum(axis=1) > closes[:, :radius].sum(axis=1)
    is_closed = closes[:, radius:].sum(axis=1) > opens[:, radius + 1 :].sum(axis=1)

    address_factor = np.where(features["addresses"][window].any(axis=1), _ADDRESSED, 1)
    reporting_factor = np.where(features["reports"][window].any(axis=1), _REPORTED, 1)
    is_quoted = is_open | is_closed | _in_long_quotation(words, hits, row)
    return np.where(is_quoted, _QUOTED, address_factor) * reporting_factor


def _in_long_quotation(
    words: NormalisedWords, hits: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Flag matches on a ``>`` quoted line, or whose nearest marks open and close a quotation."""
    if not len(hits):
        return np.zeros(0, bool)
    units = words.units
    hit_starts = words.places.start[hits]
    letter_table = _build_normalisation_tables()[0]
    text_start = words.text_offsets[row]
    text_end = words.text_offsets[row + 1]
    newlines = np.append(0, np.flatnonzero(units == ord("\n")))
    line_start = (
        np.maximum(newlines[newlines.searchsorted(hit_starts) - 1], text_start) + 1
    )

    is_quote_mark = np.isin(units, [*map(ord, QUOTATION_MARKS)], kind="sort")
    marks = np.concatenate([[0], np.flatnonzero(is_quote_mark), [len(units)]])
    letter_before, letter_after = (
        letter_table[units.take(marks + side, mode="clip")] > 0 for side in (-1, 1)
    )
    marks, opens = (
        marks[~(letter_before & letter_after)],
        letter_after[~(letter_before & letter_after)],
    )
    next_mark = marks.searchsorted(hit_starts)
    opening = marks[next_mark - 1]
    closing = marks[next_mark]
    in_range = (
        (text_start < opening)
        & (closing < text_end)
        & (closing - opening <= MAX_QUOTATION_LENGTH)
    )
    return (units[line_start] == ord(">")) | (
        in_range & opens[next_mark - 1] & ~opens[next_mark]
    )


def find_nearest_terms(trie: Trie, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Run ``Trie.nearest``, also matching repeated letters and homoglyphs for one extra edit."""
    term_ids, edits = trie.nearest(words)
    deobfuscated = enumerate(map(_deobfuscate, words))
    retries = {
        i: word for i, word in deobfuscated if word != words[i] and term_ids[i] < 0
    }
    retry_ids, retry_edits = trie.nearest(list(retries.values()))
    term_ids[list(retries)], edits[list(retries)] = retry_ids, retry_edits + 1
    return term_ids, edits


def _deobfuscate(word: str) -> str:
    if not word.isascii() and _LATIN.search(word):
        word = word.translate(HOMOGLYPHS)
    return _STRETCHED.sub(r"\1", word)


@lru_cache(maxsize=1)
def _word_feature_cache(lexicon: Lexicon) -> WordCache:
    trie = Trie(lexicon.terms)

    def compute_features(tokens: pa.Array) -> pa.Array:
        words = NormalisedWords.decode(tokens)
        features = np.zeros(len(tokens), _WORD_FEATURES_DTYPE)
        features["term"], edits = find_nearest_terms(trie, words)
        matched = np.flatnonzero(features["term"] >= 0)
        hits = [i for i in matched if words[i] not in lexicon.ordinary]
        features["weight"][hits] = _EDIT_DISCOUNT ** edits[hits]
        features["addresses"] = [word in SECOND_PERSON_WORDS for word in words]
        features["reports"] = [word in REPORTING_WORDS for word in words]
        return pack_rows(features[:, None].view(np.uint8))

    return WordCache(compute_features)


@cache
def _build_normalisation_tables() -> tuple[np.ndarray, np.ndarray]:
    """Map each UTF-16 code unit to its normalised letter and its symbol substitution; 0 if none."""
    letter_table, symbol_table = np.zeros((2, 2**16), _CODE_UNIT_DTYPE)
    for char in filter(str.isalnum, map(chr, range(2**16))):
        base, *marks = unicodedata.normalize("NFKD", char.lower())
        folded = (
            base
            if all(map(unicodedata.combining, marks)) and ord(base) < 2**16
            else char
        )
        letter_table[ord(char)] = ord(LEET_DIGITS.get(folded, folded))
    for symbol, letter in LEET_SYMBOLS.items():
        symbol_table[ord(symbol)] = ord(letter)
    return letter_table, symbol_table
