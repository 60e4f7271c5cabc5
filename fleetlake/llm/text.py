"""Per-document text metrics, computed on UTF-8 bytes.

Words are delimited by ASCII whitespace (space and the control characters from tab to carriage return). Lines are
delimited by line feeds, and blank lines are ignored.
"""

import operator
import string
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

REPEAT_WINDOW = 5

# Memory-intensive steps process long texts in blocks of this many items.
BLOCK_SIZE = 2**16

_SYMBOLS, _SPACES, _UPPER, _DIGITS = (
    np.frombuffer(characters.encode(), np.uint8)
    for characters in (
        "#*$%&|<>",
        string.whitespace,
        string.ascii_uppercase,
        string.digits,
    )
)
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()
_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in ".!?\"'”»…。！？")


class TextMetrics(NamedTuple):
    """Counts computed over a full text."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # occurrences of the characters #*$%&|<>
    n_dup_lines: int  # lines that duplicate an earlier line
    n_repeat_words: (
        int  # words covered by a repeated 5-gram, including its first occurrence
    )
    n_lines: int
    n_open_lines: int  # lines without terminal punctuation
    n_stutters: int  # words identical to the previous word
    n_letterless_words: int  # words made up only of ASCII digits and punctuation
    n_upper: int  # ASCII uppercase letters
    n_digits: int
    n_garbled: int  # U+FFFD replacement characters, which mark undecodable bytes


def measure(text: bytes) -> TextMetrics:
    """Compute all metrics for `text`."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    byte_counts = sum(
        np.bincount(block, minlength=256)
        for block in blocks(np.frombuffer(text, np.uint8))
    )
    continuation_bytes = byte_counts[0x80:0xC0].sum()
    return TextMetrics(
        n_words=len(words),
        word_chars=int(len(text) - continuation_bytes - byte_counts[_SPACES].sum()),
        n_symbols=int(byte_counts[_SYMBOLS].sum()),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_open_lines=sum(
            not line.rstrip().endswith(_SENTENCE_TERMINATORS) for line in lines
        ),
        n_stutters=sum(map(operator.eq, words, words[1:])),
        n_letterless_words=len(words)
        - len(text.translate(None, _NON_LETTER_BYTES).split()),
        n_upper=int(byte_counts[_UPPER].sum()),
        n_digits=int(byte_counts[_DIGITS].sum()),
        n_garbled=text.count("�".encode()),
    )


def blocks(items: np.ndarray, overlap: int = 0) -> Iterator[np.ndarray]:
    """Split `items` into one or more views, each overlapping the next by `overlap` items."""
    return (
        items[start : start + BLOCK_SIZE + overlap]
        for start in range(0, len(items) or 1, BLOCK_SIZE)
    )


def word_ngrams(words: list[bytes], n: int) -> zip:
    """Return an iterator over all tuples of `n` consecutive words."""
    return zip(*(islice(words, start, None) for start in range(n)))


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_counts = Counter(word_ngrams(words, REPEAT_WINDOW))
    if len(ngram_counts) > len(words) - REPEAT_WINDOW:
        return 0
    num_repeated = last_end = 0
    for end, ngram in enumerate(word_ngrams(words, REPEAT_WINDOW), REPEAT_WINDOW):
        if ngram_counts[ngram] > 1:
            num_repeated += min(REPEAT_WINDOW, end - last_end)
            last_end = end
    return num_repeated


def trigram_profile(text: bytes, hash_bits: int) -> np.ndarray:
    """Hash byte trigrams into `2**hash_bits` buckets and return the square roots of their relative frequencies.

    The result is a unit vector, or the zero vector for an empty text.
    """
    counts = np.zeros(2**hash_bits, np.int64)
    for block in blocks(np.frombuffer(b" " + text + b" ", np.uint8), overlap=2):
        codes = block.astype(np.uint32)
        trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        counts += np.bincount(
            trigrams * np.uint32(0x9E3779B1) >> (32 - hash_bits), minlength=2**hash_bits
        )
    return np.sqrt(counts / max(len(text), 1), dtype=np.float32)
