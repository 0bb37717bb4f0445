"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton yields a word's vocabulary matches in order of end position. The Viterbi
pass over them tracks only the best score and token count at each position, so no backtracking is
needed. There is no shuffle.
"""

import heapq
import math
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from loadwright.llm.documents import select_texts
from loadwright.llm.tasks import map_texts
from loadwright.llm.words import WordCache, to_list_array, sum_per_list

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class Unigram:
    """A unigram vocabulary of scored pieces. `normalise` is applied to text before segmentation.

    Follows the unigram models of SentencePiece and the tokenizers library. The path with the
    highest total score is selected, with ties broken by the longest final piece. An
    out-of-vocabulary character counts as one token per byte with `byte_fallback`; otherwise
    consecutive unknown characters form one token. Sums use double precision, as in tokenizers.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        normalise: Callable[[str], str],
        byte_fallback: bool,
    ):
        self._normalise = normalise
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._longest = max(map(len, scores))
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        # If no piece crosses a word boundary, every segmentation splits at those boundaries.
        crosses_words = any(re.search("[^▁]▁", piece) for piece in scores)
        can_split_words = not crosses_words and (byte_fallback or "▁" in scores)
        self._word = re.compile("▁*[^▁]+|▁+" if can_split_words else "(?s).+")

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "Unigram":
        """Load the non-special pieces, their scores and the normaliser from a `.model` file.

        BPE models store ranks instead of scores. Their pieces are assigned log probabilities
        following Zipf's law, so the resulting token counts only approximate those of the BPE
        merges.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        normal_ids = [
            index for index in ids if not any(check(index) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(index): model.get_score(index) for index in normal_ids
        }
        if all(score.is_integer() for score in scores.values()):
            # Single-precision scores, as in the model files, keep all sums exact.
            scores = dict(
                zip(scores, (-np.log1p(normal_ids)).astype(np.float32).tolist())
            )
        return cls(
            scores, lambda text: model.normalize(text), any(map(model.is_byte, ids))
        )

    def words(self, text: str) -> list[str]:
        """Normalise `text` and split it into parts whose tokens can be counted independently."""
        return self._word.findall(self._normalise(text))

    def _steps(self, word: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return each match as (inclusive end, (length, score, token count)), longest first per end.

        A token count of 0 marks an unknown character that may merge with a preceding unknown.
        """
        matches = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknown_matches = (
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else 0,
                ),
            )
            for end, char in enumerate(word)
            if char not in self._characters
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))

    def count(self, word: str) -> int:
        # Viterbi state for recent positions: (best score, token count, ends with an unknown).
        paths = deque([(0.0, 0, False)], maxlen=self._longest + 1)
        current_end = -1
        for end, (length, score, n_tokens) in self._steps(word):
            if end > current_end:
                current_end, best_score = end, -math.inf
                paths.append(None)
            prev_score, prev_count, prev_is_unknown = paths[-1 - length]
            if prev_score + score > best_score:
                best_score = prev_score + score
                paths[-1] = (
                    best_score,
                    prev_count + (n_tokens or not prev_is_unknown),
                    not n_tokens,
                )
        return paths[-1][1]


def count_tokens(docs: DataFrame, vocabulary: Unigram) -> DataFrame:
    """Return `doc_id` and `n_tokens` for every row, including rows with duplicate or null ids.

    Null or empty texts have 0 tokens, and long texts are not truncated. See `Unigram` for
    tie-breaking. Other columns are ignored, and empty input returns no rows.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        cache = WordCache(
            lambda words: pa.array(map(vocabulary.count, words), pa.int32())
        )
        for batch in batches:
            word_lists = map(vocabulary.words, batch["text"].to_pylist())
            word_arrays = [pa.array(words, pa.string()) for words in word_lists]
            words = to_list_array(
                pa.concat_arrays(word_arrays), list(map(len, word_arrays))
            )
            yield batch["doc_id"], sum_per_list(
                cache.of_words(words.flatten()).to_numpy(), words
            )

    return map_texts(
        select_texts(docs), process_partition, "doc_id long, n_tokens long"
    )
