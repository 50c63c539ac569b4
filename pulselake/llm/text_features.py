"""Language-independent, document-level features for distinguishing prose from low-quality text."""

import string

import numpy as np

from pulselake.llm.support.arrays import run_start_mask, sliding_hashes
from pulselake.llm.support.batches import Texts, WordSpans

# The fraction of a text's bytes in each group is a feature. Control and non-ASCII bytes form two additional groups.
_CHARACTER_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|<>",
    "'\"()[]{}",
    "+-/=@\\^_`~",
)
_GROUP_COUNT = len(_CHARACTER_GROUPS) + 2
_CHAR_TO_GROUP = {
    character: group_id
    for group_id, group in enumerate(_CHARACTER_GROUPS, 2)
    for character in group
}
_BYTE_TO_GROUP = np.array(
    [_CHAR_TO_GROUP.get(chr(byte), byte >> 7) for byte in range(256)], np.uint8
)


def text_features(texts: Texts) -> np.ndarray:
    """Return one feature vector per text. Ratios are square-root transformed to spread out small values."""
    words = WordSpans(texts)
    n_bytes = np.diff(texts.offsets)
    n_words = np.diff(words.offsets)
    lengths = words.ends - words.starts
    word_to_text = np.repeat(np.arange(len(texts)), n_words)

    def compute_word_ratio(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts)) / np.maximum(n_words, 1)

    def find_duplicate_ngrams(n: int) -> np.ndarray:
        hashes = sliding_hashes(words.hashes, n)
        text_idx = word_to_text[: len(hashes)]
        keys = np.sort(
            (text_idx << 40 | (hashes >> 24).astype(np.int64))[
                text_idx == word_to_text[n - 1 :]
            ]
        )
        return keys[~run_start_mask(keys)] >> 40

    group_ids = np.split(_BYTE_TO_GROUP[texts.data], texts.offsets[1:-1])
    is_consecutive_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        word_to_text[1:] == word_to_text[:-1]
    )
    ratios = np.column_stack(
        [
            np.array([np.bincount(ids, minlength=_GROUP_COUNT) for ids in group_ids])
            / np.maximum(n_bytes, 1)[:, None],
            compute_word_ratio(word_to_text[lengths <= 3]),
            compute_word_ratio(word_to_text[lengths >= 20]),
            compute_word_ratio(word_to_text[1:][is_consecutive_repeat]),
            compute_word_ratio(find_duplicate_ngrams(1)),
            compute_word_ratio(find_duplicate_ngrams(3)),
        ]
    )
    return np.column_stack(
        [np.sqrt(ratios), np.log1p(n_words), np.log1p(n_bytes / np.maximum(n_words, 1))]
    )
