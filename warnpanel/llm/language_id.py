"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by binding its letter
vectors: rotating each by its position and multiplying them element-wise. A text or language profile
is built by bundling (summing) trigram vectors, each weighted by the square root of its count so
that a single repeated word cannot dominate. The predicted language is the one whose profile has the
highest cosine similarity to the text's profile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.llm.batches import (
    lengths_to_offsets,
    mix64,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from warnpanel.llm.rows import quoted_col, expand_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_CODE_POINT_BITS = 21
_TRIGRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles: sorted ``languages`` and their ``prototypes``, one unit vector per row."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``; see `identify_languages`."""
        result_schema = "lang_pred string, score double"
        return sliced_udf(self._nearest, result_schema, size=1 << 19, row_bytes=4096)(
            text
        )

    def _nearest(self, texts: pa.Array) -> pa.Array:
        trigrams, row_indices = _extract_trigrams(texts)
        encoded = pa.array(trigrams).dictionary_encode()
        shape = len(texts), len(encoded.dictionary)
        flat_counts = np.bincount(
            row_indices * shape[1] + encoded.indices.to_numpy(),
            minlength=np.prod(shape),
        )
        counts = flat_counts.reshape(shape)
        profiles = _bundle_profiles(
            encoded.dictionary.to_numpy(), counts, self.prototypes.shape[1]
        )

        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_trigrams = counts.any(axis=1)
            similarities = np.einsum(
                "td,ld->tl", _l2_normalise(profiles[has_trigrams]), self.prototypes
            )
            predictions[has_trigrams] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_trigrams] = similarities.max(axis=1).clip(0, 1)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dimensions: int = 2048,
) -> LanguageProfiles:
    """Fit one profile per language from all labelled rows that contain at least one letter.

    Trigrams are counted, aggregated and bundled on the executors. Only the final profiles are
    collected to the driver, and more than `MAX_LANGUAGES` of them raises a ``ValueError``. All sums
    are over integers, so the result is independent of partitioning. Rows are not deduplicated.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def count_trigrams(batches):
        for lang, rows in _split_by_language(batches):
            for row_slice in iter_slices(rows["text"]):
                trigrams, counts = pc.value_counts(
                    _extract_trigrams(rows["text"][row_slice])[0]
                ).flatten()
                columns = {
                    "lang": pa.repeat(lang, len(counts)),
                    "trigram": trigrams,
                    "n": counts,
                }
                yield pa.record_batch(columns)

    def build_partial_profiles(batches):
        for lang, rows in _split_by_language(batches):
            profile = _bundle_profiles(
                rows["trigram"].to_numpy(), rows["n"].to_numpy()[None], dimensions
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, 1), "profile": list(profile)}
            )

    profile_sums = (
        docs.select(
            quoted_col(lang_col).cast("string").alias("lang"),
            quoted_col(text_col).alias("text"),
        )
        .dropna()
        .mapInArrow(count_trigrams, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("lang")
        .mapInArrow(build_partial_profiles, "lang string, profile array<long>")
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(profile_sums) > MAX_LANGUAGES * dimensions:
        raise ValueError(
            f"{lang_col} has over {MAX_LANGUAGES:,} values; is it the right column?"
        )
    prototypes = _l2_normalise(profile_sums["value"].to_numpy().reshape(-1, dimensions))
    return LanguageProfiles(profile_sums["lang"].unique().to_pylist(), prototypes)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the nearest language) and ``score`` (cosine similarity, floored at 0).

    Predictions depend only on the text, so identical texts get identical results. Ties go to the
    language that sorts first. Texts that are null or contain no letters get ``und`` with score 0,
    as do all texts if ``profiles`` has no languages.
    """
    return expand_struct(docs, profiles.identify(quoted_col(text_col)))


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least ``min_score`` for some language.

    Unrelated text scores about ``1 / sqrt(dimensions)``. If ``profiles`` has no languages, the
    score check is skipped and every row containing a letter is kept.
    """
    text = quoted_col(text_col)
    if not profiles.languages:
        return docs.filter(text.rlike(r"\p{L}"))
    prediction = profiles.identify(text)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _split_by_language(batches):
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centred on each letter, packed into one integer, and its row index.

    Letters are lower-cased. Non-letters map to code point 0, which marks a word boundary.
    """
    lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
    code_points = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), np.uint32)
    letter_lookup = np.zeros(code_points.max() + 1, np.int64)
    letters = [
        code_point
        for code_point in np.flatnonzero(np.bincount(code_points))
        if chr(code_point).isalpha()
    ]
    letter_lookup[letters] = letters
    code_points = letter_lookup[code_points]
    positions = np.flatnonzero(code_points)
    trigrams_per_text = np.diff(
        np.searchsorted(
            positions, lengths_to_offsets([len(text) + 1 for text in lowered])
        )
    )
    trigrams = (
        code_points[positions - 1] << 2 * _CODE_POINT_BITS
        | code_points[positions] << _CODE_POINT_BITS
        | code_points[positions + 1]
    )
    return trigrams, np.repeat(np.arange(len(texts)), trigrams_per_text)


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors. A set bit represents -1, so XOR acts as multiplication."""
    trigram_vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    lane_offsets = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) << np.uint64(
        _CODE_POINT_BITS
    )
    for position in range(3):
        code_points = (trigrams >> position * _CODE_POINT_BITS) & (
            2**_CODE_POINT_BITS - 1
        )
        letters, letter_indices = np.unique(
            code_points.astype(np.uint64), return_inverse=True
        )
        letter_vectors = mix64(mix64(letters[:, None] + lane_offsets)).view(np.uint8)
        trigram_vectors ^= np.roll(letter_vectors, position, axis=1)[letter_indices]
    return np.unpackbits(trigram_vectors, axis=1)


def _bundle_profiles(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Build one profile per row of ``counts``, a matrix with one column per trigram."""
    profiles = np.zeros((len(counts), dimensions), np.int64)
    for start in range(0, len(trigrams), _TRIGRAMS_PER_BATCH):
        batch_slice = slice(start, start + _TRIGRAMS_PER_BATCH)
        weights = np.rint(8 * np.sqrt(counts[:, batch_slice]))
        totals = weights.sum(axis=1, keepdims=True)
        exact_dtype = np.float32 if totals.max() < 2**24 else np.float64
        negative_totals = weights.astype(exact_dtype) @ _encode_trigrams(
            trigrams[batch_slice], dimensions
        ).astype(exact_dtype)
        profiles += (totals - 2 * negative_totals).astype(np.int64)
    return profiles


def _l2_normalise(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
