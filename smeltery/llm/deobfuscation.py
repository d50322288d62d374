"""Deobfuscate words with a noisy channel model.

A character language model describes the clean text, and the channel models obfuscation: homoglyph
substitution, inserted separators and repeated letters. Each observed character therefore has a few candidate
outputs, which form a lattice. Viterbi decoding finds the most likely path through it. Plain words have only
one path, so the decoder runs only where the lattice branches and copies the rest unchanged.
"""

import math
import re
import string
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.batches import TokenizedTexts, limit_batch_bytes

# Characters per n-gram. Four 16-bit characters are packed into one 64-bit key.
NGRAM_ORDER = 4
START_PADDING = " " * (NGRAM_ORDER - 1)

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Channel costs, as negative natural log probabilities.
SUBSTITUTION_COST = 3.0
INSERTION_COST = 4.0
FIRST_REPEAT_COST = 3.0
FURTHER_REPEAT_COST = 0.3
SPACED_WORD_END_COST = 2.0

LETTER = r"[^\W\d_]"
SEPARATOR_CHARS = " \t._*-"
SPACED_WORD_PATTERN = re.compile(
    rf"(?<![\w@$])(?:[\w@$!][{SEPARATOR_CHARS}]{{1,3}}){{2,}}[\w@$!](?![\w@$])"
)
# SIGNS can replace a letter anywhere in a word. INNER_SIGNS are treated as punctuation at the end of a word.
SIGNS = "0123456789@$€"
INNER_SIGNS = "!|+(*._\u00ad\u200b-"
PUNCTUATION = "".join(sorted(set(string.punctuation) - set(SIGNS)))
OBFUSCATION_PATTERN = re.compile(
    rf"({LETTER})(?:\1|[{SIGNS}]|[{INNER_SIGNS}]+\w)|[{SIGNS}!|+]{LETTER}"
)
IS_SIGN, IS_INNER_SIGN = (
    np.isin(np.arange(2**14), list(map(ord, signs))) for signs in (SIGNS, INNER_SIGNS)
)
REPEATED_LETTER_PATTERN = re.compile(rf"({LETTER})(?=\1)")
MAX_CACHE_ENTRIES = 300_000


class MemoCache(dict):
    """Memoization cache for a single-argument function. Cleared when it reaches ``MAX_CACHE_ENTRIES``."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key: str) -> object:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._function(key)
        return result


class NgramCounts:
    """Counts of fixed-length n-grams, at 16 bytes per entry. Sorted so that n-grams sharing a context are contiguous."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
        sums = np.zeros(len(unique_ngrams) + 1, np.int64)
        np.add.at(sums, inverse_indices + 1, counts)
        self._grams = array("Q", unique_ngrams.tobytes())
        self._sums = array("q", sums.cumsum().tobytes())

    def between(self, start: int, end: int) -> tuple[int, int]:
        """Return the number of distinct n-grams with keys in ``[start, end)`` and their total count."""
        low = bisect_left(self._grams, start)
        high = bisect_left(
            self._grams, end, low, min(low + end - start, len(self._grams))
        )
        return high - low, self._sums[high] - self._sums[low]


class CharacterModel:
    """Within-word character n-gram model with Witten-Bell interpolation."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        masks = {
            length: np.uint64(2 ** (16 * length) - 1)
            for length in range(1, NGRAM_ORDER + 1)
        }
        self._by_length = {
            length: NgramCounts(ngrams.view(np.uint64) & mask, counts)
            for length, mask in masks.items()
        }
        self._common = max(3, 1e-7 * int(counts.sum()))

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the last character given the preceding ones. A space ends a word."""
        probability, key = 1 / 256, _encode_ngram(ngram)
        for length, counts in self._by_length.items():
            suffix = key % (1 << 16 * length)
            context = suffix >> 16 << 16
            num_distinct, total = counts.between(context, context + 2**16)
            if num_distinct:
                probability = (
                    counts.between(suffix, suffix + 1)[1] + num_distinct * probability
                ) / (total + num_distinct)
        return -math.log(probability)

    def is_common(self, ngram: str) -> bool:
        key = _encode_ngram(ngram)
        return (
            bool(ngram)
            and self._by_length[len(ngram)].between(key, key + 1)[1] >= self._common
        )


class LatticeDecoder:
    """Viterbi decoder for short spans, combining a :class:`CharacterModel` with the channel costs."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self._costs = MemoCache(model.cost)

    def decode(
        self, span: str, spaced: bool = False, before: str = START_PADDING
    ) -> str:
        """Return the lowest-cost decoding of a span. Each state is the n-gram context for the next character."""
        paths: dict[str, tuple[float, tuple | None]] = {before: (0.0, None)}
        for arcs in self.lattice(span, spaced):
            next_paths: dict[str, tuple[float, tuple | None]] = {}
            for context, (path_cost, backpointer) in paths.items():
                for output, arc_cost in arcs:
                    state = (
                        START_PADDING
                        if output == " "
                        else (context + output)[1 - NGRAM_ORDER :]
                    )
                    total_cost = (
                        path_cost
                        + arc_cost
                        + (self._costs[context + output] if output else 0.0)
                    )
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (output, backpointer)
            paths = next_paths
        outputs, backpointer = [], paths[START_PADDING][1]
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return "".join(reversed(outputs)).rstrip(" ")

    @staticmethod
    def lattice(span: str, spaced: bool) -> Iterator[list[tuple[str, float]]]:
        """Yield the (output, channel cost) arcs for each character, then for the end of the span."""
        for i, char in enumerate(span):
            if spaced and char in SEPARATOR_CHARS:
                yield [("", 0.0), (" ", SPACED_WORD_END_COST)]
                continue
            arcs = [
                (char, 0.0),
                *((letter, SUBSTITUTION_COST) for letter in HOMOGLYPHS.get(char, "")),
            ]
            if i and span[i - 1] == char:
                arcs.append(
                    (
                        "",
                        (
                            FURTHER_REPEAT_COST
                            if i > 1 and span[i - 2] == char
                            else FIRST_REPEAT_COST
                        ),
                    )
                )
            elif not char.isalpha():
                arcs.append(("", INSERTION_COST))
            yield arcs
        yield [(" ", 0.0)]

    def restore_ending(self, suffix: str) -> str:
        """Deobfuscate a word suffix. The input starts with its n-gram context, which is omitted from the result."""
        before = (
            suffix[: len(START_PADDING)].rpartition(" ")[2].rjust(len(START_PADDING))
        )
        span = suffix[len(START_PADDING) :]
        is_obfuscated = OBFUSCATION_PATTERN.search(
            before + span
        ) and not self._is_ordinary(before + span)
        return self.decode(span, before=before) if is_obfuscated else span

    def _is_ordinary(self, suffix: str) -> bool:
        """Return whether the suffix is alphabetic and its doubled letters occur only in common n-grams."""
        padded = suffix + " "
        ends = (
            match.end() + offset
            for match in REPEATED_LETTER_PATTERN.finditer(suffix)
            for offset in (1, 2)
        )
        ngrams = (padded[end - NGRAM_ORDER : end] for end in ends)
        return suffix.lstrip().rstrip(PUNCTUATION).isalpha() and all(
            map(self.model.is_common, ngrams)
        )


class Deobfuscator:
    """Deobfuscates full texts, caching decoded word suffixes."""

    def __init__(self, model: CharacterModel):
        self.spans = LatticeDecoder(model)
        self._endings = MemoCache(self.spans.restore_ending)

    def restore(self, text: str) -> str:
        """Return the most likely clean text, lowercased and with single spaces between words.

        All paths through a word share the prefix before its first ambiguous position, so decoding starts there.
        """
        collapsed = SPACED_WORD_PATTERN.sub(
            lambda match: self.spans.decode(match[0], spaced=True), text.lower()
        )
        padded = f"{START_PADDING}{' '.join(collapsed.split())} "
        parts, cursor = [], len(START_PADDING)
        for position in _find_ambiguous_positions(padded):
            if position >= cursor:
                parts.append(padded[cursor:position])
                cursor = padded.index(" ", position)
                parts.append(
                    self._endings[padded[position - len(START_PADDING) : cursor]]
                )
        return "".join(parts) + padded[cursor:-1]


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character n-gram model on the ``text`` column. It is unpruned, so it grows with the distinct n-grams.

    Only alphabetic words, with optional trailing punctuation, are counted so that the model does not learn
    obfuscated spellings. If there are no such words, every character is equally likely.
    """
    counts = (
        docs.select("text")
        .mapInArrow(
            lambda batches: map(_count_ngrams, limit_batch_bytes(batches)),
            "gram long, count long",
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return CharacterModel(counts["gram"].to_numpy(), counts["count"].to_numpy())


def _encode_ngram(ngram: str) -> int:
    """Pack an n-gram into an integer key, using 16 bits per character."""
    key = 0
    for char in ngram:
        key = key << 16 | ord(char) & 0xFFFF
    return key


def _find_ambiguous_positions(text: str) -> list[int]:
    """Return the indices of characters that are repeated or may be substitutions or insertions."""
    codepoints = np.frombuffer(text.encode("utf-32-le"), "<i4")
    current = codepoints[:-1]
    following = codepoints[1:]
    is_sign = IS_SIGN.take(current, mode="clip") | (
        IS_INNER_SIGN.take(current, mode="clip") & (following != ord(" "))
    )
    return np.flatnonzero(is_sign | (current == following)).tolist()


def _count_ngrams(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"])
    is_clean = pc.utf8_is_alpha(pc.utf8_rtrim(words.vocabulary, PUNCTUATION)).to_numpy(
        zero_copy_only=False
    )
    clean_words = pc.utf8_lower(words.vocabulary.filter(is_clean))
    word_counts = np.bincount(words.codes, minlength=len(is_clean))[is_clean]

    padded = START_PADDING + START_PADDING.join(clean_words.to_pylist()) + START_PADDING
    codepoints = (
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
        .astype(np.uint16)
        .astype(np.int64)
    )
    weights = np.repeat(
        word_counts, pc.utf8_length(clean_words).to_numpy() + len(START_PADDING)
    )
    ngrams = sum(
        codepoints[i : i + len(weights)] << 16 * (NGRAM_ORDER - 1 - i)
        for i in range(NGRAM_ORDER)
    )
    within_word = (ngrams & 0xFFFFFFFF) != (ord(" ") << 16 | ord(" "))
    encoded = pa.array(ngrams[within_word]).dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy(), weights[within_word]).astype(
        np.int64
    )
    return pa.record_batch({"gram": encoded.dictionary, "count": counts})
