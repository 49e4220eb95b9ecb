"""Token ids of whole texts through the ``tokenizers`` library, each distinct word encoded once.

A word-level tokenizer never joins letters across white space, so the ids of a
text are the ids of its words in a row. Arrow cuts a group of texts at white
space and finds what is distinct among the pieces; each of those is looked up
once. The library sees only words that this process hasn't met lately, many in
one call.

Defined cases: a null text counts as empty and has no ids.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterable, Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stockroom.llm.workers import keep_in_worker

#: Words, and what else stands between white space. A run of letters is a word of its own where white space or an
#: ASCII symbol follows; ``'`` and ``<`` are not among those symbols, since they can begin longer pieces of text.
#: Latin letters come first, as a class of their own is found faster.
WORDS = re.compile(
    r"[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[\s!-&(-/:;=-@\[-`{-~]|\Z)"
    r"|[^\W\d_]++(?=[\s!-&(-/:;=-@\[-`{-~]|\Z)|[\S\x1c-\x1f]+"
)
#: The only letter whose small form is a letter with a mark, which would join symbols after it.
DOTTED_I = "\u0130"
CHUNKS = re.compile(r"[\S\x1c-\x1f]+")
#: Texts are encoded in groups of about this many bytes; a word that a group repeats is looked up once.
GROUP_BYTES = 4_000_000
#: Words in one call of the library.
CALL_WORDS = 5_000


class TextEncoder:
    """Encodes texts with a tokenizer file (its JSON content) that marks the end of every word.

    At most ``remembered`` words stay known from one group of texts to the next.
    """

    def __init__(self, content: bytes, remembered: int = 250_000):
        # A task has one core; threads of the library would each hold memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        mark = self.tokenizer.model.end_of_word_suffix
        if mark:
            self.word_ends[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.keeps_letters = self._keeps(ascii_lowercase)

    def _keeps(self, word: str) -> bool:
        """Whether the tokenizer hands this word to its model as it is."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        kept = normalizer.normalize_str(word) if normalizer else word
        return kept == word and (not cutter or [piece for piece, _ in cutter.pre_tokenize_str(word)] == [word])

    def encode(self, texts: pa.StringArray | Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, in order."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        rows = max(1, len(texts) * GROUP_BYTES // max(texts.nbytes, 1))
        for first in range(0, len(texts), rows):
            yield from self._encode_group(texts.slice(first, rows))

    def _encode_group(self, texts: pa.StringArray) -> Iterator[bytes]:
        # Beyond ASCII the tokenizer's own order of normalisation counts.
        texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        chunks = pc.ascii_split_whitespace(texts)
        distinct = chunks.flatten().dictionary_encode()
        ids = pa.array(self._look_up(_to_list(distinct.dictionary)), pa.large_binary()).take(distinct.indices)
        # The ids of a text's chunks lie next to each other.
        _, ends, data = ids.buffers()
        places = np.frombuffer(ends, "<i8")[chunks.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        data = memoryview(data or b"")
        for start, end in zip(places, places[1:]):
            yield bytes(data[start:end])

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        if 2 * len(self.known) >= self.remembered:
            self.older, self.known = self.known, {}
        found = self._remember(chunks)
        unseen = [place for place, ids in enumerate(found) if ids is None]
        cut = {place: _words(chunk) for place in unseen if not (chunk := chunks[place]).isalpha()}
        pieces = list(set().union(*cut.values()))
        words = {word for word, ids in zip(pieces, self._remember(pieces)) if ids is None}
        words.update(chunks[place] for place in unseen if place not in cut)
        self._learn(words)
        for place in unseen:
            chunk = chunks[place]
            if place in cut:
                self.known[chunk] = b"".join([self.known[word] for word in cut[place]])
            found[place] = self.known[chunk]
        return found

    def _remember(self, words: list[str]) -> list[bytes | None]:
        """Ids of words that were met lately, which are kept for longer; None for the others."""
        found = list(map(self.known.get, words))
        if self.older:
            for place, ids in enumerate(found):
                if ids is None and (ids := self.older.get(words[place])) is not None:
                    found[place] = self.known[words[place]] = ids
        return found

    def _learn(self, words: set[str]) -> None:
        plain = [word for word in words if word.isalpha()]
        other = list(words.difference(plain))
        if self.keeps_letters:
            self._encode_letters(word for word in plain if word.isascii())
            plain = [word for word in plain if not word.isascii()]
        # The library's own result takes much more room than the ids, so it is asked for few words at a time.
        for some, encode in ((plain, self._encode_plain), (other, self._encode_each)):
            for first in range(0, len(some), CALL_WORDS):
                encode(some[first : first + CALL_WORDS])

    def _encode_letters(self, words: Iterable[str]) -> None:
        """Words of ASCII letters, which need nothing but the tokenizer's model."""
        model = self.tokenizer.model
        for word in words:
            ids = [token.id for token in model.tokenize(word.lower())]
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, words: list[str]) -> None:
        """Words of letters alone, encoded as one text and cut after each end of a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.word_ends[ids]) + 1
        if len(ends) != len(words):  # some word is several pieces of text
            return self._encode_each(words)
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word] = data[start:end]
            start = end

    def _encode_each(self, words: list[str]) -> None:
        for word, encoding in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, dtype="<u4").tobytes()


def _to_list(chunks: pa.StringArray) -> list[str]:
    """Chunks hold no line break, so they are converted as one string."""
    if not len(chunks):
        return []
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(chunks)], pa.int32()), chunks), "\n")
    return joined[0].as_py().split("\n")


def _words(text: str) -> list[str]:
    if text.isascii():
        return WORDS.findall(text.lower())
    # Beyond ASCII the tokenizer's own order of normalisation counts.
    return (CHUNKS if DOTTED_I in text else WORDS).findall(text)


def worker_encoder(content: bytes) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return keep_in_worker(("encoding", hashlib.sha256(content).digest()), lambda: TextEncoder(content))
