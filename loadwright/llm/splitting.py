"""Pre-tokenization: splitting texts into the pieces that byte-level BPE encodes independently."""

import sys

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from loadwright.llm.words import to_list_array

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# Like an unassigned code point, this character is not a letter, digit or whitespace.
_PLACEHOLDER_CHAR = "\ufffd"


def _find_unassigned_characters() -> str:
    """Return letters and digits known to `regex` but unassigned in tiktoken's Unicode version."""
    regex_chars = "".join(
        regex.findall(_LETTER_OR_DIGIT, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    tiktoken_chars = bytes(encoding.encode_ordinary(regex_chars)).decode()
    return "".join(sorted(set(regex_chars) - set(tiktoken_chars)))


class PreTokenizer:
    """Finds the matches of `pattern`, using tiktoken's Unicode definition of letters and digits.

    Otherwise, upgrading the `regex` package would change the token ids of texts in new scripts.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        unassigned = _find_unassigned_characters()
        self._recent = f"[{_PLACEHOLDER_CHAR}{unassigned}]"
        self._stand_ins = str.maketrans(dict.fromkeys(unassigned, _PLACEHOLDER_CHAR))

    def _pieces(self, text: str, has_unassigned: bool) -> pa.Array:
        if not has_unassigned:
            return pa.array(self._pattern.findall(text), pa.string())
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return pa.array(
            (text[match.start() : match.end()] for match in matches), pa.string()
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens. `texts` must be non-empty and contain no nulls."""
        has_unassigned = pc.match_substring_regex(texts, self._recent)
        pieces = list(map(self._pieces, texts.to_pylist(), has_unassigned.to_pylist()))
        return to_list_array(pa.concat_arrays(pieces), list(map(len, pieces)))
