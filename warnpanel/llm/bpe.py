"""Byte-level BPE encoding and decoding that matches the tokenizers library for the same file.

Texts are pre-tokenized, `merge_tree` applies the merges once per distinct pre-token in a batch, and
the token IDs are reassembled in order. No shuffle is needed. The vocabulary is loaded on the driver
and serialised with the tasks, so executors do not need access to the file.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from warnpanel.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
    to_struct_array,
)
from warnpanel.llm.merge_tree import Merges
from warnpanel.llm.rows import quoted_col, expand_struct

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Contraction suffixes that form a single pre-token with the leading apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, holding the bytes of each token ID and the merge rules."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    added_ids: dict[str, int]
    kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a tokenizers JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
        byte_to_char |= {byte: chr(256 + i) for i, byte in enumerate(non_printable)}
        to_bytes = {ord(char): byte for byte, char in byte_to_char.items()}

        vocab = config["model"]["vocab"]
        rules = config["model"]["merges"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        regular = (token for token in vocab if token not in added)
        tokens = {
            vocab[token]: token.translate(to_bytes).encode("latin-1")
            for token in regular
        }
        tokens |= {token_id: token.encode() for token, token_id in added.items()}
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
            ),
            byte_ids=np.array([vocab[byte_to_char[byte]] for byte in range(256)]),
            merges=Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            added_ids=added,
            kinds=_build_char_class_table(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        split_texts = [added_pattern.split(text or "") for text in texts.to_pylist()]
        pretokens, part_offsets = self._cut(
            [part for parts in split_texts for part in parts]
        )

        added = pa.array(list(self.added_ids), pa.binary())
        dict_encoded = pa.concat_arrays([added, pretokens]).dictionary_encode()
        regular = dict_encoded.dictionary[len(added) :]
        data = np.frombuffer(b"".join(regular.to_numpy(zero_copy_only=False)), np.uint8)
        ids, offsets = self.merges.apply(
            self.byte_ids[data], lengths_to_offsets(pc.binary_length(regular))
        )
        ids = np.append(np.fromiter(self.added_ids.values(), np.int32), ids)
        offsets = np.append(np.arange(len(added)), offsets + len(added))

        indices = dict_encoded.indices.to_numpy()[len(added) :]
        lengths = np.diff(offsets)[indices]
        text_offsets = lengths_to_offsets(lengths)[
            part_offsets[lengths_to_offsets(list(map(len, split_texts)))]
        ]
        return to_list_array(
            text_offsets, ids[concat_ranges(offsets[indices], lengths)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.tokens) - 1
        tokens = self.tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0))
        joined = pc.binary_join(to_list_array(offsets, tokens), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _cut(self, parts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize ``parts`` and return the pre-tokens as bytes, with per-part offsets.

        Merges never cross pre-token boundaries. A pre-token is an added token, a contraction, a run
        of letters, numbers or other symbols with an optional leading space, or whitespace. The last
        whitespace character before non-whitespace is split off: a space prefixes the next
        pre-token, and any other whitespace character becomes its own pre-token.
        """
        text = "".join(parts)
        part_offsets = lengths_to_offsets(list(map(len, parts)))
        code_points = np.frombuffer(f"{text} ".encode("utf-32-le"), np.uint32)
        classes = self.kinds[code_points]
        is_last_space = np.append(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE), False
        )
        is_last_space[part_offsets - 1] = False
        is_start = (
            np.append(
                True, (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
            )
            | is_last_space
        )
        is_start[part_offsets] = True
        for part, offset in zip(parts, part_offsets.tolist()):
            if part in self.added_ids:
                is_start[offset + 1 : offset + len(part)] = False
                continue
            for match in _CONTRACTION.finditer(part):
                if is_start[offset + match.start()]:
                    (
                        is_start[offset + match.start() + 1],
                        is_start[offset + match.end()],
                    ) = (False, True)

        data = np.frombuffer(f"{text} ".encode(), np.uint8)
        bounds = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        return to_binary_array(byte_offsets[bounds], data), np.searchsorted(
            bounds, part_offsets
        )


def encode_texts(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Encode each row independently into ``token_ids``. Null or empty text gives an empty array.

    Special tokens are not inserted, but any that appear literally in the text map to their IDs.
    """
    return docs.withColumn(
        "token_ids", sliced_udf(bpe.encode, "array<int>")(quoted_col(text_col))
    )


def decode_ids(df: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """Decode token IDs, including special tokens, into a ``decoded`` column.

    Null lists, null IDs and unknown IDs decode to empty text. Invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = F.arrow_udf(lambda ids: bpe.decode(ids), "string")
    return df.withColumn("decoded", decode_udf(quoted_col(ids_col)))


def encode_and_decode(
    docs: DataFrame, bpe: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Fuse `encode_texts` and `decode_ids` to avoid sending the IDs to a second Python worker."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = bpe.encode(texts)
        return to_struct_array(token_ids=ids, decoded=bpe.decode(ids))

    round_trip_udf = sliced_udf(round_trip, "token_ids array<int>, decoded string")
    return expand_struct(docs, round_trip_udf(quoted_col(text_col)))


def _build_char_class_table() -> np.ndarray:
    """Map each code point to a character class, using the tokenizers library's Unicode version."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(pattern), "").normalize_str(all_chars)
        classes[np.frombuffer(class_chars.encode("utf-32-le"), np.uint32)] = char_class
    return classes


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normaliser or affixes, is supported"
        )
