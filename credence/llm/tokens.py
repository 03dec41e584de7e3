"""Token ids of texts by a byte-level BPE tokenizer file, encoding each distinct piece once.

Byte-level BPE cuts a text into pieces (words with their leading space,
numbers, punctuation, white space) and encodes each piece by itself. Pieces
repeat, so a worker keeps the ids of those it has met.
"""

from __future__ import annotations

import json
import re

import numpy as np

# Letters and numbers among the characters below U+0250, where the cut is done here.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼-¾"
_PIECES = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+")
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters that leave the cut to the tokenizer: other scripts, and separators that libraries class differently.
_OTHER = re.compile("[\x1c-\x1f\x85ɐ-\U0010ffff]")
_PLAIN = re.compile(f" [{_LETTER}]+")

CACHED_PIECES = 400_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer file; added tokens have none."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte, added = _byte_characters(), {t["content"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if token not in added:
            found[i] = bytes(byte[c] for c in token)
    return found


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``, without special tokens.

    Vocabularies whose ids follow the order of merges can be read as ranks;
    new pieces are then encoded many at a time. Other files, and texts that
    spell an added token, are encoded by the tokenizer itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.added = [t["content"] for t in spec["added_tokens"]]
        before = spec["pre_tokenizer"] or {}
        self.by_piece = (spec["normalizer"] is None and before.get("type") == "ByteLevel"
                         and before.get("use_regex", True) and not before.get("add_prefix_space"))
        self.ids: dict[str, bytes] = {}
        self.ranks = self._ranks(spec) if self.by_piece else None

    def _ranks(self, spec: dict):
        import tiktoken

        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [vocabulary["".join(m)] for m in merges]
        if order != sorted(order) or spec["model"].get("ignore_merges"):
            return None
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in self.added}
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.width[i] = len(token)
        return tiktoken.Encoding("ranks", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces that are not kept yet, as little-endian unsigned 32-bit numbers."""
        plain = [p for p in pieces if _PLAIN.fullmatch(p)] if self.ranks else []
        found = {}
        if plain:  # in one text these are cut at their spaces again; their sizes tell whose ids are whose
            ids = np.array(self.ranks.encode_ordinary("".join(plain)), "<u4")
            ends = np.cumsum([len(p.encode()) for p in plain])
            cuts = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
            data = ids.tobytes()
            start = 0
            for piece, end in zip(plain, (4 * cuts).tolist(), strict=True):
                found[piece] = data[start:end]
                start = end
        rest = [p for p in pieces if p not in found]
        for piece, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            found[piece] = np.array(e.ids, "<u4").tobytes()
        return found

    def encode_once(self, text: str) -> np.ndarray:
        """The ids of a text that names no added token, or of which the tokenizer reads these as plain text; keeps no pieces."""
        if self.ranks and not _OTHER.search(text):
            return np.array(self.ranks.encode_ordinary(text), "<u4")
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        cut = [_PIECES.findall(t) if self.by_piece and not _OTHER.search(t) and not any(a in t for a in self.added)
               else None for t in texts]
        ids = self.ids
        new = {p for pieces in cut if pieces for p in pieces if p not in ids}
        if new:
            found = self._learn(list(new))
            if len(ids) + len(found) <= CACHED_PIECES:
                ids.update(found)
            else:
                ids = ids | found
        whole = iter(self.tokenizer.encode_batch_fast([t for t, c in zip(texts, cut, strict=True) if c is None],
                                                      add_special_tokens=False))
        return [np.array(next(whole).ids, "<u4").tobytes() if pieces is None else b"".join(map(ids.__getitem__, pieces))
                for pieces in cut]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, which keeps its pieces from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


# Stands between words that are encoded together; as a control character it is a token of its own.
_BETWEEN = "\x01"
CACHED_WORDS = 700_000
# A line of letters up to U+00FE, then ASCII signs but for the apostrophe, with which contractions begin; other lines match empty.
_SIMPLE_WORD = re.compile(rb"(?m)^(?:((?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbe])++)([!-&(-/:-@\[-`{-~]*+)$|.*$)")
_WORD_END = "</w>"
# Bytes of lower-case letters, and what the last one of a word is written as: that of the capital, or of y with dots for a sharp s.
_LETTER_BYTES = frozenset([0xC3, 0x9F, *range(97, 123), *range(0xA0, 0xBF)])
_LAST = np.arange(256, dtype=np.uint8)
_LAST[[b for b in _LETTER_BYTES if b > 0x9F or b < 0x80]] -= 32
_LAST[[0x9F, 0xC3]] = 0xBF, 0xC3


class WordEncoder:
    """Encodes texts with a tokenizer file that drops white space, each distinct word once.

    New words are encoded as one text with a mark between them, whose id tells
    their ids apart. Those of Latin letters are merged by rank if the file allows
    it, which is several times faster.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        mark = self.tokenizer.encode(f"a {_BETWEEN} a", add_special_tokens=False).ids
        if len(mark) != 3 or mark != self.tokenizer.encode(f"a{_BETWEEN}a", add_special_tokens=False).ids:
            raise ValueError(f"{path} doesn't drop white space")
        self.mark = mark[1]
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ranks = self._ranks(spec)
        self.width = np.ones(self.size + 256, np.int64)
        for token, i in spec["model"]["vocab"].items():
            self.width[i] = len(token.removesuffix(_WORD_END))
        self.ids: dict[bytes, bytes] = {}

    @staticmethod
    def _ranks(spec: dict):
        """Merges of lower-case words whose last letter, which has tokens of its own, is written as a capital.

        None if ids don't follow the order of merges.
        """
        import tiktoken

        if spec["model"].get("end_of_word_suffix") != _WORD_END or "Lowercase" not in json.dumps(spec["normalizer"]):
            return None
        vocabulary = spec["model"]["vocab"]
        order = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if order != sorted(order):
            return None
        byte, ranks = _byte_characters(), {}
        for token, i in vocabulary.items():
            letters = bytes(byte.get(c, 0) for c in token.removesuffix(_WORD_END))
            if not _LETTER_BYTES.issuperset(letters):
                continue
            if not token.endswith(_WORD_END):
                ranks[letters] = i
            elif letters[-1] != 0xC3:
                ranks[letters[:-1] + bytes([_LAST[letters[-1]]])] = i
        free = max(vocabulary.values()) + 1  # the library wants every byte to have a rank
        others = [bytes([b]) for b in range(256) if bytes([b]) not in ranks]
        ranks |= {b: free + i for i, b in enumerate(others)}
        return tiktoken.Encoding("words", pat_str="[a-zß-öø-þ]*[A-ZÀ-ÖØ-Þÿ]", mergeable_ranks=ranks, special_tokens={})

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of letters; an empty word has none."""
        data = np.frombuffer(bytearray(b"\n".join([*words, b""]).decode().lower().encode()), np.uint8)
        ends = np.flatnonzero(data == 10)
        data[ends - 1] = _LAST[data[ends - 1]]
        ids = np.array(self.ranks.encode_ordinary(data[data != 10].tobytes().decode()), "<u4")
        cuts = (4 * np.searchsorted(np.cumsum(self.width[ids]), ends - np.arange(len(ends)), "right")).tolist()
        data = ids.tobytes()
        return [data[start:cut] for start, cut in zip([0, *cuts], cuts)]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        found = {}
        if self.ranks:
            letters, after = zip(*_SIMPLE_WORD.findall(b"\n".join(words)), strict=True)
            signs = {b: self._encode(b.decode()).tobytes() for b in set(after)}
            found = {word: ids + signs[b] for word, ids, b in zip(words, self._merge(letters), after, strict=True) if ids}
            words = [word for word in words if word not in found]
        mark = _BETWEEN.encode()
        plain = [word for word in words if mark not in word]
        ids = self._encode(f" {_BETWEEN} ".join([*(b"\n".join(plain).decode("utf-8", "replace").split("\n")), ""]))
        cuts, data = (4 * np.flatnonzero(ids == self.mark)).tolist(), ids.tobytes()
        found |= {word: data[start:cut] for word, start, cut in zip(plain, [0, *(c + 4 for c in cuts)], cuts)}
        for word in words:
            if mark in word:
                found[word] = self._encode(word.decode("utf-8", "replace")).tobytes()
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        cut = [t.split() for t in texts]
        ids = self.ids
        while len(ids) > CACHED_WORDS:  # the last ones are dropped
            ids.popitem()
        new = set().union(*cut).difference(ids)
        if new:
            ids.update(self._learn(list(new)))
        return [b"".join(map(ids.__getitem__, words)) for words in cut]


_word_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """This worker's word encoder for a tokenizer file."""
    if path not in _word_encoders:
        _word_encoders[path] = WordEncoder(path)
    return _word_encoders[path]
