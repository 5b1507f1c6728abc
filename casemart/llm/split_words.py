"""Detect toxic words that are split by a space, such as `dim wit`."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from casemart.llm.sentences import MAX_WORDS, Sentences
from casemart.llm.string_kernel import KernelSvm

# Join adjacent words only if those matching a keyword prefix or suffix total at least this length.
MIN_LETTERS = 3


class SplitWordScorer:
    """Scores adjacent words as a single word, unless the exact pair occurs in `clean_sentences`."""

    def __init__(
        self,
        svm: KernelSvm,
        keywords: Sequence[str],
        clean_sentences: Iterable[Sequence[str]],
    ):
        self.svm = svm
        self.heads = {word[:i] for word in keywords for i in range(1, len(word))}
        self.tails = {word[i:] for word in keywords for i in range(1, len(word))}
        self.min_letters = min(
            [MIN_LETTERS, *(len(word) for word in keywords if len(word) > 1)]
        )
        pairs = (pair for sentence in clean_sentences for pair in pairwise(sentence))
        self.harmless = {
            pair for pair in pairs if pair[0] in self.heads or pair[1] in self.tails
        }

    def rescore(
        self, sentences: Sentences, vocabulary: list[str], scores: np.ndarray
    ) -> None:
        """Update `scores` in place where a joined pair is toxic and outscores its two words."""
        left = sentences.words[:-1]
        right = sentences.words[1:]
        prefix_lengths, suffix_lengths = (
            np.fromiter(
                (len(word) * (word in affixes) for word in vocabulary), np.int32
            )
            for affixes in (self.heads, self.tails)
        )
        is_candidate = np.append(
            prefix_lengths.take(left) + suffix_lengths.take(right) >= self.min_letters,
            False,
        )
        # A maximum-length sentence may have been split between the two halves of a word.
        ends = sentences.sentence_offsets[1:][
            np.diff(sentences.sentence_offsets) < MAX_WORDS
        ]
        is_candidate[
            np.append(ends, sentences.sentence_offsets[sentences.text_offsets]) - 1
        ] = False
        positions = np.flatnonzero(is_candidate)

        vocab_size = len(vocabulary)
        codes = left[positions].astype(np.int64) * vocab_size + right[positions]
        codes, inverse = np.unique(codes, return_inverse=True)
        pairs = [
            (vocabulary[code // vocab_size], vocabulary[code % vocab_size])
            for code in codes.tolist()
        ]
        joined_scores = self.svm.word_scores(["".join(pair) for pair in pairs])
        joined_scores[np.fromiter((pair in self.harmless for pair in pairs), bool)] = (
            -np.inf
        )
        joined_scores = joined_scores.take(inverse)

        # Select pairs greedily by descending score, using each word at most once.
        matches = np.flatnonzero(joined_scores + self.svm.bias > 0)
        used_positions = set()
        for i in matches[np.argsort(-joined_scores[matches], kind="stable")]:
            pair_positions = [positions[i], positions[i] + 1]
            if (
                used_positions.isdisjoint(pair_positions)
                and joined_scores[i] > scores[pair_positions].sum()
            ):
                scores[pair_positions] = joined_scores[i], 0
                used_positions.update(pair_positions)
