"""Encode text as little-endian uint32 token ids using a ``tokenizers`` vocabulary file."""

import os
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pulsemill.llm.arrays import iter_chunks

ID_BYTES = 4

# Cache size per Python worker, enough for the token ids of about a million words.
WORD_CACHE_BYTES = 32 << 20
# The word cache is scanned once per text chunk of this size.
_STEP_BYTES = 2 << 20
_MAX_CHUNKS = 256
_END_OF_CYRILLIC = 0x0530

# Covers every ASCII whitespace character, mixed with words, numbers, punctuation and accents.
_PROBE_TEXT = (
    " The  cat's 12 hats,\tin\nNew York:\r\n\nété \u0301a \x0b- of\x0cthe end. "
)


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    return (_encode_text(tokenizer, text.as_py()) for text in texts)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        if pre_tokenizer
        else [text]
    )


def _letters_and_marks(tokenizer: Tokenizer) -> tuple[dict[int, str], str]:
    """Return each letter's normalized form within a word, and the punctuation that ends a word."""
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
        pieces = _pre_tokenize(tokenizer, letter)
        if len(pieces) == 1 and _pre_tokenize(tokenizer, f"a{letter}a") == [
            f"a{pieces[0]}a"
        ]:
            translation_table[ord(letter)] = pieces[0]
    for added_token in tokenizer.get_added_tokens_decoder().values():
        translation_table.pop(ord(added_token.content[0]), None)
    punctuation = [
        char for char in ".,;:!?" if _pre_tokenize(tokenizer, f"a{char}") == ["a", char]
    ]
    return translation_table, "".join(punctuation)


class WordEncoder:
    """Encodes texts word by word, caching each word's token ids in an Arrow table.

    The table uses a quarter of the memory of an equivalent dict. Once it exceeds ``max_bytes``, all
    words are evicted except those in the current chunk, which include all the frequent ones.
    """

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = WORD_CACHE_BYTES) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._max_bytes = max_bytes
        self._spellings, self._marks = _letters_and_marks(tokenizer)
        self._letters = "".join(map(chr, self._spellings))
        self.known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text. ``texts`` must not contain nulls."""
        for chunk in iter_chunks(texts, _STEP_BYTES):
            yield from (
                ids.as_py() for ids in self._encode_part(chunk.cast(pa.string()))
            )
        # An idle worker would otherwise retain all the memory allocated for its last batch.
        pa.default_memory_pool().release_unused()

    def _encode_part(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        offsets = words.offsets
        words = words.values.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words and their trailing punctuation separately to reduce distinct cache keys."""
        stems = pc.utf8_rtrim(words, self._marks)
        suffixes = pc.utf8_ltrim(words, self._letters)
        is_alphabetic = self._is_plain(stems)
        segments = [
            pc.if_else(is_alphabetic, stems, words),
            pc.if_else(is_alphabetic, suffixes, ""),
        ]
        segments = pa.concat_arrays(segments).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _is_plain(self, words: pa.Array) -> pa.Array:
        return pc.equal(pc.utf8_ltrim(words, self._letters), "")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        hits = self.known.filter(pc.is_in(self.known["word"], words))
        misses = self._learn(words.filter(pc.invert(pc.is_in(words, hits["word"]))))
        entries = pa.concat_tables([hits, misses]).combine_chunks()
        is_full = self.known.get_total_buffer_size() > self._max_bytes
        self.known = entries if is_full else pa.concat_tables([self.known, misses])
        if self.known["word"].num_chunks > _MAX_CHUNKS:
            self.known = self.known.combine_chunks()
        return entries["ids"].take(pc.index_in(words, entries["word"])).combine_chunks()

    def _learn(self, words: pa.Array) -> pa.Table:
        """Encode uncached words.

        Alphabetic words bypass the normalizer and pre-tokenizer, which cost more than encoding.
        """
        pairs = zip(words.to_pylist(), self._is_plain(words).to_pylist(), strict=True)
        ids = (
            (
                pack_ids(
                    [
                        token.id
                        for token in self._model.tokenize(
                            word.translate(self._spellings)
                        )
                    ]
                )
                if is_alphabetic
                else _encode_text(self._tokenizer, word)
            )
            for word, is_alphabetic in pairs
        )
        return pa.table({"word": words, "ids": pa.array(ids, pa.binary())})


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Callable[[pa.Array], Iterator[bytes]]:
    """Build a function that encodes texts with a JSON vocabulary, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. Words repeat often, so
    caching their ids gives the same result many times faster. Other tokenizers fall back to
    encoding the full text.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full = partial(_encode_texts, tokenizer)
    encode_by_word = WordEncoder(tokenizer).encode
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if list(encode_by_word(probe)) == list(encode_full(probe))
        else encode_full
    )
