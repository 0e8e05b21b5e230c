"""Tokenize text using a ``tokenizers`` vocabulary file.

Byte-level BPE never merges across word boundaries, and words repeat throughout a corpus. Texts are
therefore split at guaranteed pre-tokenizer boundaries, and each distinct piece is encoded once per
task. The token IDs match those from full-text encoding, which is the fallback for other tokenizers.
"""

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sweepframe.llm.blocks import (
    WHITESPACE,
    VectorizedCache,
    split_by_size,
    map_blocks,
    lengths_to_offsets,
    pack_segments,
    unpack_segments,
)

_BLOCK_BYTES = 4 << 20
_BYTES_PER_CALL = 2048

# Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_UNSURE, _SPACE, _BREAK, _MARK, _LETTER, _WIDE = range(6)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _classify_byte(code: int) -> int:
    if code in WHITESPACE:
        return _SPACE if code == ord(" ") else _BREAK
    if ord("!") <= code <= ord("~"):
        return _LETTER if chr(code).isalpha() else _MARK
    return _WIDE if code >= 0xC2 and code not in _UNICODE_SPACE_LEAD_BYTES else _UNSURE


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokenization.

    Split before whitespace that directly precedes a visible character, and also after it unless it is
    a space. Also split at text boundaries and between an ASCII letter and a following digit or punctuation mark.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:].copy()
    next_class[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = (
        _UNSURE
    )
    before_visible = next_class >= _MARK
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (current_class == _SPACE) | (current_class == _BREAK)
    ) & before_visible
    is_boundary[1:-1] |= (current_class == _BREAK) & before_visible | (
        current_class == _LETTER
    ) & (next_class == _MARK)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes blocks of UTF-8 texts, producing one binary value of packed token IDs per text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = "<u2" if self.size <= 1 << 16 else "<u4"
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._by_piece = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not config["normalizer"]
            and bool(added_tokens)
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each full text with a separate tokenizer call."""
        strings = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(
            (np.array(self._ids(text), self.dtype).tobytes() for text in strings),
            pa.large_binary(),
        )

    def blocks(
        self, blocks: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """Yield each block with the token IDs of its ``text`` column."""
        cache = VectorizedCache(self._pieces)
        for block in blocks:
            yield block, (
                self._piecewise(block["text"], cache)
                if self._by_piece
                else self.whole(block["text"])
            )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piecewise(self, texts: pa.Array, cache: VectorizedCache) -> pa.Array:
        data, text_offsets = unpack_segments(texts)
        boundaries = _piece_offsets(data, text_offsets)
        ids, piece_offsets = unpack_segments(
            cache(pack_segments(data, boundaries)), self.dtype
        )
        encoded = pack_segments(
            ids, piece_offsets[boundaries.searchsorted(text_offsets)]
        )
        # A boundary may fall inside a special token, so the rare texts containing one use full-text encoding.
        has_special = self._holds_added_token(texts)
        return (
            pc.replace_with_mask(
                encoded, has_special, self.whole(texts.filter(has_special))
            )
            if has_special.any()
            else encoded
        )

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        content = unpack_segments(texts)[0].tobytes()
        match_masks = (
            pc.match_substring(texts, token)
            for token in self._added
            if token.encode() in content
        )
        no_matches = np.zeros(len(texts), bool)
        return np.any(
            [
                no_matches,
                *(mask.to_numpy(zero_copy_only=False) for mask in match_masks),
            ],
            axis=0,
        )

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode multiple pieces per tokenizer call, using a special token as the separator."""
        if self._holds_added_token(pieces).any():
            return self.whole(pieces)
        separator, separator_id = next(iter(self._added.items()))
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        batch_bounds = split_by_size(pc.binary_length(pieces), _BYTES_PER_CALL)
        batch_texts = (
            separator.encode()
            .join([*piece_bytes[start:stop], b""])
            .decode(errors="replace")
            for start, stop in batch_bounds
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batch_texts)), self.dtype)
        is_separator = ids == separator_id
        return pack_segments(
            ids[~is_separator],
            lengths_to_offsets(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def tokenize(docs_df: DataFrame, vocabulary_file: str) -> tuple[DataFrame, Encoder]:
    """Replace ``text`` with a binary ``ids`` column, packed using the returned encoder's ``dtype``.

    Null text is treated as empty, and no special tokens are added.
    """
    definition = Path(vocabulary_file).read_text(encoding="utf-8")
    broadcast_definition = docs_df.sparkSession.sparkContext.broadcast(definition)
    passthrough_fields = [
        f"`{name}` {dtype}" for name, dtype in docs_df.dtypes if name != "text"
    ]
    schema = ", ".join([*passthrough_fields, "ids binary"])
    return map_blocks(
        docs_df, partial(_encode_blocks, broadcast_definition), schema, _BLOCK_BYTES
    ), _get_encoder(definition)


def _encode_blocks(
    definition: Broadcast, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, ids in _get_encoder(definition.value).blocks(blocks):
        yield block.drop_columns("text").append_column("ids", ids)
