"""Executor-side tokenization and sentence boundary detection for tokenizers that drop whitespace."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from warnpanel.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Matches a sentence-final word: terminal punctuation, optionally followed by quotes or brackets.
_SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*$"""
_MAX_KNOWN_WORDS = 1 << 19
_WORDS_PER_CALL = 256


class WordTokenizer:
    """Tokenizer with a per-word cache that returns the same ids as the tokenizers library."""

    def __init__(self, path: str):
        """Load a tokenizers JSON file, with truncation and padding disabled."""
        self._library = Tokenizer.from_file(str(path))
        self._library.no_truncation()
        self._library.no_padding()
        probe = " It's one,\ttwo  words.\n\n3 é "
        if self._encode(probe) != [
            *chain.from_iterable(map(self._encode, probe.split()))
        ]:
            raise ValueError("the tokenizer must cut at white space and drop it")
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            f"{word}. {word.capitalize()}," for word in ["it's", "xyzzy", *added_tokens]
        )
        (normalised_probe,) = _normalise_texts(pa.array([probe])).to_pylist()
        self._takes_plainer = self._encode(normalised_probe) == self._encode(probe)

        suffix = getattr(self._library.model, "end_of_word_suffix", None) or ()
        vocabulary = self._library.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True

        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)
        self._ends_sentence = np.zeros(0, bool)

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, a sentence-end mask over them, and the text offsets."""
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = (
            _normalise_texts(texts) if self._takes_plainer else texts.cast(pa.string())
        )
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        tokens = to_list_array(self._offsets, self._ids).take(cache_indices)
        ids = tokens.values.to_numpy()
        offsets = tokens.offsets.to_numpy()
        is_sentence_boundary = np.zeros(offsets[-1] + 1, bool)
        is_sentence_boundary[offsets[1:][self._ends_sentence[cache_indices]]] = True
        return ids, is_sentence_boundary[1:], offsets[text_offsets]

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        cached_words = self._words[:_MAX_KNOWN_WORDS]
        matches = pc.index_in(cached_words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses), len(cached_words))
        return cache_indices

    def _learn(self, new_words: pa.Array, num_cached: int) -> None:
        """Truncate the cache to ``num_cached`` words, then encode and append ``new_words``."""
        is_alpha = pc.utf8_is_alpha(new_words).to_numpy(zero_copy_only=False)
        order = np.argsort(~is_alpha, kind="stable")
        batches = np.split(order, range(_WORDS_PER_CALL, len(order), _WORDS_PER_CALL))
        texts = new_words.to_numpy(zero_copy_only=False)
        encoded = (
            self._encode_words(texts[batch], is_alpha[batch].all()) for batch in batches
        )
        ids, lengths = map(np.concatenate, zip(*encoded))
        inverse = np.argsort(order)
        ids = ids[concat_ranges(lengths_to_offsets(lengths)[inverse], lengths[inverse])]
        lengths = lengths[inverse]

        ends_sentence = pc.match_substring_regex(new_words, _SENTENCE_END).to_numpy(
            zero_copy_only=False
        )
        self._words = pa.concat_arrays([self._words[:num_cached], new_words])
        self._ids = np.append(self._ids[: self._offsets[num_cached]], ids)
        self._offsets = np.append(
            self._offsets[:num_cached],
            self._offsets[num_cached] + lengths_to_offsets(lengths),
        )
        self._ends_sentence = np.append(self._ends_sentence[:num_cached], ends_sentence)

    def _encode_words(
        self, words: np.ndarray, all_alpha: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the words and the token count of each.

        Encoding the words as one string is twice as fast, and the result can be split back into
        words if each has exactly one end-of-word token.
        """
        if all_alpha:
            ids = np.array(self._encode(" ".join(words)), np.uint32)
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        encodings = self._library.encode_batch_fast(
            list(words), add_special_tokens=False
        )
        ids_per_word = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids_per_word), np.uint32), np.array(
            [*map(len, ids_per_word)]
        )

    def _encode(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Normalise "Word," to "word ,", which reduces the number of distinct words by a third.

    Only ASCII characters with ASCII neighbours are changed. Token ids are unaffected if the
    tokenizer is case-insensitive and splits before punctuation.
    """
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    data = np.frombuffer(bytearray(b" ").join([b"", *encoded, b""]), np.uint8)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_lower = data - np.uint8(ord("a")) < 26
    is_upper = data - np.uint8(ord("A")) < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    data[1:-1][is_space[:-2] & is_upper[1:-1] & is_lower[2:]] += ord("a") - ord("A")
    punct_indices = np.flatnonzero(is_lower[:-2] & is_punct[1:-1] & is_space[2:]) + 1
    offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    spaced = np.insert(data, punct_indices, ord(" "))
    return to_binary_array(
        offsets + np.searchsorted(punct_indices, offsets), spaced
    ).view(pa.string())
