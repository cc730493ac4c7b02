"""Two interpolated Kneser-Ney bigram models, one per class, with shared backoff counts.

Independently estimated models would differ by chance on every rare n-gram, and that noise would
outweigh the few discriminative words. Each per-class n-gram count is therefore shrunk toward the
class's share of the pooled count, with less shrinkage the stronger the evidence that the n-gram is
associated with toxic text. The probability mass freed by discounting and pruning is also pooled.

Each word is tokenized into *pieces*: its stem (a fixed-length prefix), followed by the whole word
if it is longer. This lets inflected forms share statistics. Class 0 is non-toxic, class 1 is toxic.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowcast.llm.batches import lengths_to_offsets, get_bytes_and_offsets
from flowcast.llm.logistic import sigmoid

DISCOUNT = 0.75
STEM_LENGTH = 5
# Prior expectation of the number of n-grams associated with toxic text.
EXPECTED_INFORMATIVE_NGRAMS = 10
# End-of-text token, also used as the context of each text's first token.
BOUNDARY = 0
# Non-ASCII punctuation trimmed from words.
QUOTES_AND_DASHES = "«»‘’‚“”„–—…¡¿"

_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


class TokenizedTexts(NamedTuple):
    """Texts stored as a flat array of `codes` indexing the token hashes in `vocabulary`.

    Codes at or above `first_word` are whole words; lower codes are stems.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    first_word: int

    def contexts(self) -> np.ndarray:
        """Return the preceding token's code for each token."""
        return np.roll(self.codes, 1)

    def forms(self) -> np.ndarray:
        """Return the code of the whole word that each token belongs to."""
        next_codes = np.roll(self.codes, -1)
        return np.where(next_codes >= self.first_word, next_codes, self.codes)


class NgramCounts(NamedTuple):
    """N-gram counts: per class (`own`), `pooled`, and per-class document frequency (`sightings`)."""

    own: np.ndarray
    pooled: np.ndarray
    sightings: np.ndarray


class NgramTables(NamedTuple):
    """Lookup tables for both models, with one row per class and a last column for unknown n-grams."""

    pieces: pd.Index
    pairs: pd.Index
    continuation: np.ndarray
    backoff: np.ndarray
    direct: np.ndarray

    def log_likelihoods(self, texts: TokenizedTexts) -> np.ndarray:
        """Return each text's mean log probability per token, with one row per class."""
        token_idx = self.pieces.get_indexer(texts.vocabulary)[texts.codes]
        context_idx = np.roll(token_idx, 1)
        bigram_idx = self.pairs.get_indexer(_bigram_keys(context_idx, token_idx))
        probabilities = [
            direct[bigram_idx] + backoff[context_idx] * continuation[token_idx]
            for direct, backoff, continuation in zip(
                self.direct, self.backoff, self.continuation
            )
        ]
        totals = np.add.reduceat(np.log(probabilities), texts.bounds[:-1], axis=1)
        return totals / np.diff(texts.bounds)


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens, dropping punctuation and ending each with `BOUNDARY`."""
    data, offsets = get_bytes_and_offsets(texts)
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(_WORD_BYTES[data])
    )
    words = pc.ascii_split_whitespace(cleaned_texts)
    encoded_words = words.flatten().dictionary_encode()
    normalized_words = pc.utf8_lower(
        pc.utf8_trim(encoded_words.dictionary, QUOTES_AND_DASHES)
    )
    word_lengths = pc.utf8_length(normalized_words).to_numpy()
    stems = pc.utf8_slice_codeunits(normalized_words, 0, STEM_LENGTH)

    vocabulary = [BOUNDARY]
    word_codes = np.full((len(normalized_words), 2), -1, np.int32)
    for col_idx, (tokens, length_threshold) in enumerate(
        [(stems, 0), (normalized_words, STEM_LENGTH)]
    ):
        has_token = word_lengths > length_threshold
        encoded_tokens = tokens.filter(has_token).cast(pa.binary()).dictionary_encode()
        word_codes[has_token, col_idx] = (
            len(vocabulary) + encoded_tokens.indices.to_numpy()
        )
        vocabulary += map(
            xxhash.xxh3_64_intdigest,
            encoded_tokens.dictionary.to_numpy(zero_copy_only=False),
        )

    codes = word_codes.take(encoded_words.indices.to_numpy(), axis=0).ravel()
    codes = np.insert(
        codes, 2 * lengths_to_offsets(words.value_lengths().to_numpy())[1:], 0
    )
    codes = codes[codes >= 0]
    end_offsets = np.flatnonzero(codes == 0) + 1
    hashes = np.array(vocabulary, np.uint64).view(np.int64)
    return TokenizedTexts(
        hashes, codes, np.append(0, end_offsets), word_codes[:, 0].max(initial=0) + 1
    )


def estimate(
    tokens: np.ndarray,
    token_counts: np.ndarray,
    continuation_counts: NgramCounts,
    bigrams: np.ndarray,
    bigram_counts: NgramCounts,
    class_token_counts: np.ndarray,
    vocab_size: int,
    n_bigrams: int,
) -> NgramTables:
    """Estimate both models from the n-grams that remain after pruning.

    `token_counts` holds the frequency of each of `tokens`, and `continuation_counts` its number of
    distinct preceding contexts. `bigrams` has a row of contexts and a row of tokens. The remaining
    arguments are totals from before pruning: tokens per class (`class_token_counts`), distinct
    tokens (`vocab_size`) and distinct bigrams (`n_bigrams`).
    """
    vocabulary = pd.Index(tokens)
    context_idx = vocabulary.get_indexer(bigrams[0])
    token_idx = vocabulary.get_indexer(bigrams[1])
    class_shares = (class_token_counts / class_token_counts.sum())[:, None]
    n_tests = len(tokens) + len(token_idx)
    token_confidence = _toxic_association_probability(
        continuation_counts.sightings, n_tests
    )
    bigram_confidence = np.maximum.reduce(
        [
            _toxic_association_probability(bigram_counts.sightings, n_tests),
            token_confidence[context_idx],
            token_confidence[token_idx],
        ]
    )

    unigram_context = np.zeros(len(tokens), np.int64)
    unigram_probs, unigram_backoff = _apply_discount(
        continuation_counts,
        token_confidence,
        class_shares,
        unigram_context,
        np.array([n_bigrams]),
    )
    bigram_probs, bigram_backoff = _apply_discount(
        bigram_counts, bigram_confidence, class_shares, context_idx, token_counts
    )
    return NgramTables(
        pieces=vocabulary,
        pairs=pd.Index(_bigram_keys(context_idx, token_idx)),
        continuation=_append_default_column(unigram_probs, 0)
        + unigram_backoff / (vocab_size + 1),
        backoff=_append_default_column(bigram_backoff, 1),
        direct=_append_default_column(bigram_probs, 0),
    )


def _toxic_association_probability(doc_freqs: np.ndarray, n_tests: int) -> np.ndarray:
    """Return the probability that each n-gram, out of `n_tests`, is more common in toxic text.

    An n-gram counts once per document because repeats add little evidence, but a stem counts once
    for each distinct word with that stem. The test is one-sided so that quoting a common harmless
    passage cannot outweigh an insult.
    """
    class_sizes = doc_freqs.sum(axis=1, keepdims=True) + 1
    expected = doc_freqs.sum(axis=0) * class_sizes / class_sizes.sum()
    log_ratio = (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(axis=0)
    return sigmoid(log_ratio + np.log(EXPECTED_INFORMATIVE_NGRAMS / n_tests)) * (
        doc_freqs[1] > expected[1]
    )


def _apply_discount(
    counts: NgramCounts,
    confidence: np.ndarray,
    class_shares: np.ndarray,
    context_idx: np.ndarray,
    context_totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted probability and each context's backoff weight, per class."""
    pooled = counts.pooled - DISCOUNT
    discounted = (
        confidence * np.maximum(counts.own - DISCOUNT, 0)
        + (1 - confidence) * class_shares * pooled
    )
    backoff_mass = class_shares * (
        context_totals - np.bincount(context_idx, pooled, len(context_totals))
    )
    total_mass = backoff_mass + [
        np.bincount(context_idx, class_counts, len(context_totals))
        for class_counts in discounted
    ]
    return discounted / total_mass[:, context_idx], backoff_mass / total_mass


def _bigram_keys(context_idx: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
    """Pack each index pair into one integer key, negative if either token is out of vocabulary."""
    return context_idx << 32 | token_idx


def _append_default_column(values: np.ndarray, default: float) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, 1)), constant_values=default)
