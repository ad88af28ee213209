"""Column-level building blocks shared by the operators."""

from lexirank.functions.text import has_non_ascii, normalized, word_count, words

__all__ = ["has_non_ascii", "normalized", "word_count", "words"]
