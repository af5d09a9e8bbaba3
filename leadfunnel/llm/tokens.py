"""Token ids of whole texts with a vocabulary file of the `tokenizers` library.

Byte-level vocabularies split a text into words before merging. A blank or line
break before a visible character always starts a new word, and letters always
end before an ASCII character that is none. Texts are cut at such places, and each
distinct part is encoded once per worker and then looked up. Arrow finds the
distinct parts of many texts at once, so no Python object is made for a repeated
word. Strings that the vocabulary defines as tokens of their own, like an
end-of-text mark, are cut out first. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4
END_ID = 0
# Distinct parts that a worker remembers before it sets them aside and drops the ones set aside before.
REMEMBERED = 150_000
# Parts that are encoded as one text.
PARTS_PER_TEXT = 500
# Bytes of text that are cut and looked up at once.
BYTES_PER_STEP = 8 * 2**20
PART_START = re.compile(rb"[ \n](?:[!-~\xc3-\xe0]|\xc2[\xa1-\xbf]|\xe1[\x80-\x99])")
ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
ASCII_OTHER = ~ASCII_LETTER & (np.arange(256) < 128)
BLANK = np.isin(np.arange(256), [0x20, 0x0A])


def part_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a part starts at each byte of UTF-8 texts that follow each other; text i takes the bytes from bounds[i] to bounds[i + 1]."""
    starts = np.zeros(len(data), dtype=bool)
    if not len(data):
        return starts
    before, this = data[:-1], data[1:]
    # Visible: ! to ~, and U+00A1 to U+167F by their first two bytes.
    visible = ((this > 0x20) & (this < 0x7F)) | ((this >= 0xC2) & (this <= 0xE1))
    for lead, low, high in ((0xC2, 0xA1, 0xBF), (0xE1, 0x80, 0x99)):
        at = np.flatnonzero(this[:-1] == lead)
        visible[at] = (this[at + 1] >= low) & (this[at + 1] <= high)
    starts[:-1] = BLANK[before] & visible
    letter = ASCII_LETTER[before]
    # The letters from À to ÿ; × and ÷ are between them.
    at = np.flatnonzero(before[:-1] == 0xC3) + 1
    letter[at] = (before[at] != 0x97) & (before[at] != 0xB7)
    after_letter = letter & ASCII_OTHER[this]
    # The next text doesn't decide how a text's last blank is cut.
    last = bounds[1:][bounds[1:] > 1] - 1
    starts[last] = False
    starts[1:] |= after_letter
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    return starts


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: `path`, else the default file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Special token strings get their special ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # A byte-level token has one character per byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        return [ids for step in _steps(texts) for ids in self._encode_step(step)]

    def _encode_step(self, texts: list[str]) -> list[bytes]:
        pieces, ends, added = [], [], []
        for text in texts:
            # Every second piece is an added token.
            split = self.added.split(text) if self.added else [text]
            pieces += [x.encode() for x in split]
            added += [i % 2 == 1 for i in range(len(split))]
            ends.append(len(pieces))
        data, bounds = b"".join(pieces), np.cumsum([0, *map(len, pieces)])
        starts = part_starts(np.frombuffer(data, dtype=np.uint8), bounds)
        for i in np.flatnonzero(added):
            starts[bounds[i] + 1:bounds[i + 1]] = False
        offsets = np.append(np.flatnonzero(starts), len(data))
        parts = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        distinct = parts.dictionary_encode()
        ids = self._look_up(distinct.dictionary.to_pylist())
        which = distinct.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // ID_BYTES
        n_ids = sizes[which]
        ends_of_parts = np.append(0, np.cumsum(n_ids))
        # Each id's place among those of the distinct parts.
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends_of_parts[:-1], n_ids) + np.arange(ends_of_parts[-1])
        out = np.frombuffer(b"".join(ids), dtype="<u4")[places].tobytes()
        cuts = ends_of_parts[np.searchsorted(offsets, bounds[[0, *ends]])] * ID_BYTES
        return [out[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _look_up(self, parts: list[bytes]) -> list[bytes]:
        """The ids of distinct parts."""
        ids = list(map(self.known.get, parts))
        new = [x for x, i in zip(parts, ids) if i is None]
        if new:
            again = {x: self.older[x] for x in new if x in self.older}
            self.known.update(again)
            self._learn([x for x in new if x not in again])
            ids = list(map(self.known.__getitem__, parts))
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        return ids

    def _learn(self, new: list[bytes]) -> None:
        joinable = [x for x in new if PART_START.match(x)]
        joined = [joinable[i:i + PARTS_PER_TEXT] for i in range(0, len(joinable), PARTS_PER_TEXT)]
        for parts, e in zip(joined, self._encoded([b"".join(x).decode() for x in joined])):
            ids = np.array(e.ids, dtype="<u4")
            ends = (np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(list(map(len, parts)))) + 1) * ID_BYTES
            data, begin = ids.tobytes(), 0
            for part, end in zip(parts, ends.tolist()):
                self.known[part] = data[begin:end]
                begin = end
        alone = [x for x in new if x not in self.known]
        self.known.update((x, np.array(e.ids, dtype="<u4").tobytes()) for x, e in zip(alone, self._encoded([x.decode() for x in alone])))

    def _encoded(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _steps(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in groups of about `BYTES_PER_STEP`."""
    step, size = [], 0
    for text in texts:
        step.append(text or "")
        size += len(step[-1])
        if size >= BYTES_PER_STEP:
            yield step
            step, size = [], 0
    if step:
        yield step


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker."""
    return TextEncoder(path)
