"""Text tokenization with a per-span cache of token ids.

A tokenizer splits text into pre-tokens and encodes each independently. Most start a new pre-token
at the last whitespace character before a word, so the spans between these boundaries can be encoded
separately and cached on each worker.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh64_hexdigest

from tallyhouse.llm.tasks import from_binary, get_process_singleton, to_binary

_WHITE_SPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MAYBE_WHITE_SPACE = b"\xc2\xe1\xe2\xe3"
_REMEMBERED_SPANS = 1_000_000
_MAX_CACHED_LENGTH = 64
_NO_LETTER = "\0"
_PROBE_TEXT = (
    "It's  one.\nTwo\n\n3 45 \t(é) 'll a \u0301 b  c!\r\nd - Über, camelCase. "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class EncodedTexts:
    """Flattened spans and token ids, with offsets to each text's spans and each span's ids."""

    spans: pa.Array
    span_offsets: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray


def _split_into_spans(
    texts: pa.Array, separators: bytes, no_split_before: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return all spans and each text's offset into them. Spans keep their leading separator."""
    data, text_offsets = from_binary(texts, "u1")
    is_separator = np.zeros(256, bool)
    starts_word = np.ones(256, bool)
    is_separator[list(separators)] = True
    starts_word[list(no_split_before)] = False
    candidates = np.flatnonzero(data[:-1] <= ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_separator.take(
        data.take(candidates)
    ) & starts_word.take(data[1:].take(candidates))
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [
        pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


class _LetterTranslationTable(dict):
    """A ``str.translate`` table mapping cased letters to their pre-tokenized form within a word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        word, *rest = _pre_tokenize(self._tokenizer, f"a{chr(code_point)}a")
        is_letter = unicodedata.category(chr(code_point)) in ("Ll", "Lu")
        is_translatable = is_letter and not rest and word[0] == word[-1] == "a"
        self[code_point] = word[1:-1] if is_translatable else _NO_LETTER
        return self[code_point]


class SpanEncoder:
    """Caching encoder that produces the same ids as encoding full texts, without special tokens.

    A probe text determines which fast paths are safe for the tokenizer. If none is, each text is
    encoded as a single span.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._model = tokenizer.model
        self._spelling = _LetterTranslationTable(tokenizer)
        self._leading_space = _pre_tokenize(tokenizer, " a")[-1][:-1]
        self._endings = {suffix: self._any_ids(suffix) for suffix in (b"", b".", b",")}

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Don't split before an added token: the pre-tokenizer treats the whitespace preceding it
        # as the end of the text.
        self._not_before = (
            _WHITE_SPACE
            + _MAYBE_WHITE_SPACE
            + bytes(t.encode()[0] for t in added_tokens)
        )
        probe = "\n\n".join([_PROBE_TEXT, *added_tokens, " end"]).encode()
        for separators, encode_span in (
            (_WHITE_SPACE, self._word_ids),
            (b" ", self._word_ids),
            (b" ", self._any_ids),
            (b"", self._any_ids),
        ):
            self._separators = separators
            self._span_ids = encode_span
            spans, _ = _split_into_spans(
                pa.array([probe]), separators, self._not_before
            )
            if b"".join(map(encode_span, spans.to_pylist())) == self._any_ids(probe):
                break

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode a column of non-null, valid UTF-8 texts."""
        spans, span_offsets = _split_into_spans(
            texts, self._separators, self._not_before
        )
        dict_encoded = spans.dictionary_encode()
        cache = self._known
        distinct_spans = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [cache.get(span) or self._learn(span) for span in distinct_spans]
        # Evict the newest entries first, since frequent spans tend to be cached early.
        if len(cache) > _REMEMBERED_SPANS:
            while len(cache) > _REMEMBERED_SPANS * 3 // 4:
                cache.popitem()
        ids_per_span = pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
        return EncodedTexts(spans, span_offsets, *from_binary(ids_per_span, "<u4"))

    def _learn(self, span: bytes) -> bytes:
        ids = self._span_ids(span)
        if len(span) <= _MAX_CACHED_LENGTH:
            self._known[span] = ids
        return ids

    def _any_ids(self, span: bytes) -> bytes:
        encoding = self._tokenizer.encode(span.decode(), add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def _word_ids(self, span: bytes) -> bytes:
        """Encode a span, calling the model directly for a space plus letters (one pre-token)."""
        word = span.rstrip(b".,")
        suffix_ids = self._endings.get(span[len(word) :])
        translated = (
            word[1:].decode().translate(self._spelling) if word[:1] == b" " else ""
        )
        if suffix_ids is None or not translated or _NO_LETTER in translated:
            return self._any_ids(span)
        tokens = self._model.tokenize(self._leading_space + translated)
        return array("I", [token.id for token in tokens]).tobytes() + suffix_ids


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], SpanEncoder]:
    """Broadcast a tokenizer and return a function that gets the current worker's encoder.

    The tokenizer file only needs to exist on the driver.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    cache_key = xxh64_hexdigest(tokenizer_json.encode())
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: get_process_singleton(
        f"encoder_{cache_key}", lambda: SpanEncoder(broadcast_json.value)
    )
