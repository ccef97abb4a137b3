"""Text normalisation and pre-tokenization for lowercase BPE vocabularies with an end-of-word suffix."""

import re

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from hopweave.llm.arrays import lengths_to_offsets, string_array

# A word is an English contraction, a run of letters, one digit, or a run of other non-whitespace characters.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
UNSEEN, SPACE, LETTER, DIGIT, OTHER = range(5)
# Text below U+0300 is already in NFC and lowercases the same way in every Unicode version.
BEYOND_LATIN = re.compile(r"[^\x00-\u02ff]")
# Long texts are normalised in chunks that end before an ASCII character, since NFC never composes across that boundary.
TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,65536}[^\x00-\x7f]*")


class WordSplitter:
    """Vectorised pre-tokenizer that applies NFC and lowercasing, then splits by ``WORD_PATTERN``.

    Python and the ``tokenizers`` library use different Unicode versions, so the library classifies each new
    character (the result is cached) and normalises any text with characters outside the Latin range.
    """

    def __init__(self) -> None:
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._matcher = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        )
        self._classes = np.full(0x110000, UNSEEN, np.uint8)

    def _normalise(self, text: str) -> str:
        if text.isascii() or not BEYOND_LATIN.search(text):
            return text.lower()
        return "".join(
            map(self._normalizer.normalize_str, TEXT_CHUNK_PATTERN.findall(text))
        )

    def _class_of(self, char: str) -> int:
        n_doubled, n_after_letter = (
            len(self._matcher.pre_tokenize_str(prefix + char)) for prefix in (char, "a")
        )
        return (SPACE, LETTER if n_after_letter == 1 else OTHER, DIGIT)[n_doubled]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        unseen = np.flatnonzero(classes == UNSEEN)
        for code_point in np.unique(code_points[unseen]).tolist():
            self._classes[code_point] = self._class_of(chr(code_point))
        classes[unseen] = self._classes[code_points[unseen]]
        return classes

    def split(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """Return the words of all texts as a flat array, and each text's offsets into it."""
        texts = [self._normalise(text) + " " for text in texts]
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes = self._classify(code_points)
        is_start = (classes != np.roll(classes, 1)) | (classes == DIGIT)
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for contraction in CONTRACTIONS:
            lookahead = code_points.take(
                apostrophes[:, None] + np.arange(len(contraction)), mode="clip"
            )
            matches = apostrophes[
                (lookahead == list(map(ord, contraction))).all(axis=1)
            ]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

        data = np.frombuffer(joined.encode(), np.uint8)
        char_starts = np.flatnonzero(is_start)
        byte_starts = np.flatnonzero(data >> 6 != 2)[char_starts]
        is_word = classes[char_starts] != SPACE
        words = string_array(data, np.append(byte_starts, len(data))).filter(is_word)
        return words, np.searchsorted(
            char_starts[is_word], lengths_to_offsets([len(text) for text in texts])
        )
