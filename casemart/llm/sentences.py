"""Split texts into sentences of normalized words, reversing simple word obfuscation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm.batches import (
    to_binary_array,
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# Text without sentence-ending punctuation is split into sentences of this many words.
MAX_WORDS = 32

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


@dataclass(frozen=True)
class Sentences:
    """Words as indices into `vocabulary`, sentences as word ranges, texts as sentence ranges."""

    vocabulary: pa.Array
    words: np.ndarray
    sentence_offsets: np.ndarray
    text_offsets: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split into sentences of lowercase, letter-only words: `W.o-r*d` and `w o r d` give `word`."""
    tokens = pc.utf8_split_whitespace(_collapse_spaced_letters(texts))
    encoded = tokens.flatten().dictionary_encode()
    distinct_tokens = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    normalized = pc.utf8_lower(distinct_tokens)
    has_non_letters = pc.invert(pc.utf8_is_alpha(normalized))
    letters = pc.replace_substring_regex(
        normalized.filter(has_non_letters), r"\PL+", ""
    )
    normalized = pc.replace_with_mask(normalized, has_non_letters, letters)
    vocabulary = normalized.dictionary_encode()

    is_sentence_end = np.asarray(
        pc.not_equal(pc.utf8_rtrim(distinct_tokens, ".!?"), distinct_tokens)
    ).take(token_ids)
    token_offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    is_word = np.asarray(pc.not_equal(normalized, "")).take(token_ids)
    word_offsets = lengths_to_offsets(is_word)
    text_boundaries = word_offsets[token_offsets]
    boundaries = np.union1d(word_offsets[1:][is_sentence_end], text_boundaries)
    n_chunks = -(-np.diff(boundaries) // MAX_WORDS)
    starts = np.repeat(boundaries[:-1], n_chunks) + MAX_WORDS * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return Sentences(
        vocabulary.dictionary,
        vocabulary.indices.to_numpy().take(token_ids[is_word]),
        np.append(starts, boundaries[-1]),
        np.searchsorted(starts, text_boundaries),
    )


def sentence_lists(texts: pa.Array) -> pa.Array:
    """Return each text as a list of sentences, where each sentence is a list of words."""
    tokenized = split_sentences(texts)
    sentences = to_list_array(
        tokenized.vocabulary.take(tokenized.words), tokenized.sentence_offsets
    )
    return to_list_array(sentences, tokenized.text_offsets)


def _collapse_spaced_letters(texts: pa.Array) -> pa.Array:
    """Remove the spaces within runs of three or more single characters."""
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(texts.cast("string"), "\n", "")
    )
    in_word = _IS_WORD_BYTE.take(data)
    is_single_char = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    is_gap = (
        (data == ord(" ")) & np.roll(is_single_char, 1) & np.roll(is_single_char, -1)
    )
    gap_indices = np.flatnonzero(is_gap & (np.roll(is_gap, 2) | np.roll(is_gap, -2)))
    collapsed = to_binary_array(
        np.delete(data, gap_indices), offsets - np.searchsorted(gap_indices, offsets)
    )
    return collapsed.view(pa.string())
