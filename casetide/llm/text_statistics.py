"""Language-agnostic document statistics for separating prose from low-quality text."""

import math
import operator
import string
from collections import Counter

import numpy as np

_PROSE_PUNCTUATION = ".,;:'\"()-"

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "line_break_share": b"\n",
    "prose_mark_share": _PROSE_PUNCTUATION.encode(),
    "exclamation_share": b"!?",
    "symbol_share": bytes(
        set(string.punctuation.encode()) - set(f"{_PROSE_PUNCTUATION}!?".encode())
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_word_share",
    "vocabulary_growth",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
)


def text_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` of a UTF-8 text, or return all zeros if it has no words."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    num_words = len(words)
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, word_counts), np.int64)
    frequencies = np.fromiter(word_counts.values(), np.int64)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(_BYTE_CLASS_MATRIX @ byte_counts / len(text)).tolist(),
        math.log1p(num_words),
        math.log(lengths @ frequencies / num_words),
        int((lengths <= 3) @ frequencies) / num_words,
        math.log1p(len(word_counts)) / math.log1p(num_words),
        int(frequencies.max() - 1) / num_words,
        sum(map(operator.eq, words, words[1:])) / num_words,
        (num_words - 1 - len(set(zip(words, words[1:])))) / num_words,
        1 - len(set(lines)) / len(lines),
    ]
