"""Re-exports the bitmap prefilter that lets the corpus operators avoid shuffling most texts."""

from loadwright.operators.sieve import BITMAP_WORDS, mark, sift

__all__ = ["BITMAP_WORDS", "mark", "sift"]
