"""Token ids of whole texts, encoding each distinct word once per Python worker.

Subword tokenizers that split at spaces give a word the same ids wherever it
stands, so a batch of texts is cut into words, only words not met before go
through the tokenizer, and Arrow puts the ids together.  Where the tokenizer
always splits letters from the signs after them, signs are words of their own.
A tokenizer or a text for which that is not certain is encoded as a whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stancekit.llm.shingles import text_bytes
from stancekit.llm.worker_memory import remembered

#: Words whose ids a worker remembers (about 200 bytes each); later new words are encoded each time they occur.
CACHED_WORDS = 500_000
#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 8 << 20
#: Kinds of characters between which a text may be cut, by their bytes; others have none.
_LETTER, _SIGN, _NEWLINE, _BLANK = 1, 2, 4, 8
#: How byte-level tokenizers split a text that they split themselves.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Split patterns that never join characters across a single space.
_SPACE_SPLITS = {
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}
#: Byte-level vocabularies write printable Latin-1 characters as themselves and other bytes, in order, from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))}
_SPACE = chr(_BYTE_CHARACTERS[0x20])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of tokenizer file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most ``limit`` bytes of text each, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _word_pattern(spec: dict) -> tuple[str | None, bool]:
    """The pattern that splits a tokenizer's words, and whether it lower-cases them.

    None if words that are cut from a text before single spaces might not have the ids that they have in the text.
    """
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]):
        return None, False
    if spec["model"]["type"] != "BPE" or spec["model"].get("dropout"):
        return None, False
    steps = (spec["normalizer"] or {"normalizers": []}).get("normalizers", [spec["normalizer"]])
    if not all(s["type"] in ("NFC", "Lowercase") or s["type"] == "Replace" and s["pattern"] == {"Regex": r"\s+"} for s in steps):
        return None, False
    lower = any(s["type"] == "Lowercase" for s in steps)
    split = spec["pre_tokenizer"] or {"type": None}
    if split["type"] == "ByteLevel":
        return (_BYTE_LEVEL_SPLIT if not split["add_prefix_space"] and split["use_regex"] and not steps else None), lower
    parts = split.get("pretokenizers", [])
    known = len(parts) == 2 and parts[0]["type"] == "Split" and parts[0]["pattern"].get("Regex") in _SPACE_SPLITS
    known = known and parts[1]["type"] == "ByteLevel" and not parts[1]["add_prefix_space"] and not parts[1]["use_regex"]
    return (parts[0]["pattern"]["Regex"] if known else None), lower


def _byte_kinds(special: list[str] | None = None) -> np.ndarray:
    """The kind of each ASCII character, only of white space if letters and signs may be joined (``special`` is None).

    Signs in ``special`` strings have none, so that no such string is cut.
    """
    kinds = np.zeros(256, np.uint8)
    if special is not None:
        kinds[0x21:0x7F] = _SIGN
        kinds[list("".join(special).encode())] = 0
        kinds[ord("A") : ord("Z") + 1] = kinds[ord("a") : ord("z") + 1] = _LETTER
    kinds[list(b" \t\n\v\f\r")] = _BLANK
    if special is not None and "\n" not in "".join(special):
        kinds[ord("\n")] = _NEWLINE
    return kinds


class Encoder:
    """Encodes texts with a tokenizers (.json) or sentencepiece (.model) file, without added special tokens."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self._piece = path.endswith(".model")
        self._cached_words = cached_words
        self._ids: dict[str, bytes] = {}
        self._kinds = _byte_kinds()
        if self._piece:
            import sentencepiece

            self._tokenizer, self._by_word = sentencepiece.SentencePieceProcessor(model_file=path), False
            self.vocabulary = self._tokenizer.vocab_size()
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()
        spec = json.loads(self._tokenizer.to_str())
        self._special = [t["content"] for t in spec["added_tokens"]]
        pattern, self._lower = _word_pattern(spec)
        self._by_word = pattern is not None
        self._keeps_space = pattern == _BYTE_LEVEL_SPLIT
        self._split = regex.compile(pattern).findall if pattern else None
        self._kinds = _byte_kinds(self._special if pattern else None)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another (uint32), and where each text's ids end; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            return self._joined(pa.array(self._whole(texts.to_pylist()), pa.large_binary()))
        odd = pc.match_substring(texts, "  ")
        words, last = self._words(pc.if_else(odd, "", texts) if pc.any(odd).as_py() else texts)
        coded = words.dictionary_encode()
        ids = self._of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat, word_ends = self._joined(pa.array(ids, pa.large_binary()).take(coded.indices))
        text_ends = np.concatenate(([0], word_ends))[last]
        if not pc.any(odd).as_py():
            return flat, text_ends
        parts = np.split(flat, text_ends[:-1])
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        for row, own in zip(rows, self._whole(texts.take(pa.array(rows)).to_pylist())):
            parts[row] = np.frombuffer(own, "<u4")
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """What texts are cut into, and how many words there are up to each text's end."""
        data, offsets = text_bytes(texts)
        cut, kinds = data == ord(" "), self._kinds[data]
        # The second bytes of letters from U+00C0 to U+00FF, which are all but two signs, and of the no-break space.
        kinds[1:][(data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)] = _LETTER
        kinds[1:][(data[:-1] == 0xC2) & (data[1:] == 0xA0)] = _BLANK
        seen, line = kinds & (_LETTER | _SIGN) > 0, kinds == _NEWLINE
        cut[1:] &= kinds[:-1] < _NEWLINE  # white space stays together
        cut[1:] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _SIGN) | seen[:-1] & line[1:]
        # A single line break stands alone.
        cut[2:] |= seen[:-2] & line[1:-1] & seen[2:]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        bounds = pa.py_buffer(np.append(starts, len(data)))
        return pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(data)), np.searchsorted(starts, offsets[1:])

    @staticmethod
    def _joined(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, ends, data = parts.buffers()
        ends = np.frombuffer(ends, np.int64)[1 : len(parts) + 1] // 4 if len(parts) else np.zeros(0, np.int64)
        return np.frombuffer(data or b"", "<u4")[: ends[-1] if len(ends) else 0], ends

    def _whole(self, texts: list[str]) -> list[bytes]:
        if self._piece:
            found = self._tokenizer.encode(texts, num_threads=1)
        else:
            found = (e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        return [np.array(ids, "<u4").tobytes() for ids in found]

    def _of_words(self, words: list[str]) -> list[bytes]:
        known = self._ids
        found = list(map(known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        # Latin-1 words are their own normal form and have the same lower case everywhere.
        plain = [i for i in new if (words[i].isascii() or max(words[i]) < "\u0100") and not any(s in words[i] for s in self._special)]
        for i, ids in zip(plain, self._of_pieces([words[i] for i in plain])):
            found[i] = ids
        rest = [i for i in new if found[i] is None]
        for i, ids in zip(rest, self._whole([words[i] for i in rest])):
            found[i] = ids
        for i in new[: max(0, self._cached_words - len(known))]:
            known[words[i]] = found[i]
        return found

    def _of_pieces(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words that hold no special token: the model encodes the pieces that the pattern finds in them."""
        tokenize, seen = self._tokenizer.model.tokenize, {}
        for word in words:
            ids = []
            word = word.lower() if self._lower else word
            letters = word[1:] if word[:1] == " " else word
            # Letters stay together under every known pattern.
            for piece in ((word if self._keeps_space else letters,) if letters.isalpha() else self._split(word)):
                if piece not in seen:
                    plain = piece.isascii() and piece.isprintable()
                    mapped = piece.replace(" ", _SPACE) if plain else piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                    seen[piece] = [t.id for t in tokenize(mapped)]
                ids += seen[piece]
            yield array("I", ids).tobytes()


@remembered(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker for ``path``; tasks that reuse the worker share its words."""
    return Encoder(path)
