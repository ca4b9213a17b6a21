"""Tokenizing by pieces: each distinct piece of text goes through the tokenizer once.

A piece is a run of white space with the text up to the next white space. Byte-level and
word-level BPE split a text into pre-tokens before merging, and no pre-token runs from text into
the white space behind it, so the ids of a text are the ids of its pieces one after the other.
Words repeat, so a task meets far fewer distinct pieces than pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from typing import Any

import numpy as np
from pyspark import TaskContext

_PIECES = re.compile(r"\s*[^ \t\n\r\f\v]+|\s+")
_SPACES = " \n\t\r\f\v"
#: White space outside ASCII, on which Python and the tokenizers may split differently.
_RARE_SPACE = re.compile(r"[^\S \t\n\r\f\v]")

ID_TYPE = np.dtype("<u4")

#: New pieces that go through the tokenizer as one text.
_PIECE_GROUP = 32


def split_pieces(text: str) -> list[str]:
    """The pieces of a text.

    A zero character is put before each white space, unless that follows another one, and the text is split
    there: a third of the time that a regular expression takes.
    """
    if "\0" in text:
        return _PIECES.findall(text)
    spaces = [space for space in _SPACES if space in text]
    for space in spaces:
        text = text.replace(space, "\0" + space)
    for space in spaces:
        text = text.replace(space + "\0", space)
    pieces = text.split("\0")
    return pieces if pieces[0] else pieces[1:]


def text_slices(texts: Iterable[str | None], max_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive lists of texts (null: empty) of about ``max_chars`` in all, so that memory stays bounded."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= max_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


#: The piece tokenizer of the stage whose task ran last in this Python worker; see ``_of_stage``.
_STAGE: dict[Any, Any] = {}


def _of_stage(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, shared by the tasks of a stage that run in this worker, one after the other."""
    forget_other_stages()
    if key not in _STAGE:
        _STAGE[key] = make()
    return _STAGE[key]


def forget_other_stages() -> None:
    """Drop what an earlier stage has left in this worker."""
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if _STAGE.get("stage") != stage or stage is None:
        _STAGE.clear()
        _STAGE["stage"] = stage


class Remembered(dict):
    """What ``value`` gives for short texts, kept for one task.

    Make one in each task and ``trim`` it between batches: it holds at most ``max_entries`` texts of
    up to ``max_chars``, and leaves with the task, so reused Python workers don't grow.
    """

    def __init__(self, value: Callable[[str], Any], max_entries: int = 200_000, max_chars: int = 48):
        forget_other_stages()
        self.value, self.max_entries, self.max_chars = value, max_entries, max_chars

    def __missing__(self, text: str) -> Any:
        value = self.value(text)
        if len(text) <= self.max_chars:
            self[text] = value
        return value

    def trim(self) -> None:
        if len(self) > self.max_entries:
            self.clear()


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Any:
    """The tokenizer of a file, without truncation and padding; kept by the Python worker, as its size is fixed."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _divider(tokenizer: Any) -> tuple[str, int] | None:
    """A special token, with its id, that the tokenizer cuts out of any text before all else."""
    for number, token in tokenizer.get_added_tokens_decoder().items():
        if token.special and not (token.normalized or token.single_word or token.lstrip or token.rstrip):
            return token.content, number
    return None


class PieceTokenizer:
    """A tokenizer file of the ``tokenizers`` library, with a bounded dictionary of the pieces met so far.

    Only pieces of up to ``max_chars`` characters are kept, ``max_pieces`` of them at most between
    batches, so the dictionary has a fixed bound in bytes. ``value`` turns the ids of a piece into what is kept for it; ``join`` puts the kept values of
    a text's pieces together. A text with white space outside ASCII is tokenized whole.
    """

    def __init__(
        self, path: str, value: Callable[[Sequence[int]], Any], join: Callable[[Iterable[Any]], Any],
        max_pieces: int = 800_000, max_chars: int = 48,
    ):
        self.tokenizer = load_tokenizer(path)
        self.divider = _divider(self.tokenizer)
        self.value, self.join, self.max_pieces, self.max_chars = value, join, max_pieces, max_chars
        self.known: dict[str, Any] = {}
        self.rare_space = False

    def _encode(self, texts: list[str]) -> Iterator[Any]:
        for start in range(0, len(texts), 10_000):
            for encoding in self.tokenizer.encode_batch_fast(texts[start : start + 10_000], add_special_tokens=False):
                yield self.value(encoding.ids)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[Any]:
        """As ``_encode``, with a special token between pieces that are encoded together, which takes less time."""
        if self.divider is None:
            yield from self._encode(pieces)
            return
        text, number = self.divider
        groups = [pieces[start : start + _PIECE_GROUP] for start in range(0, len(pieces), _PIECE_GROUP)]
        for start in range(0, len(groups), 300):
            part = groups[start : start + 300]
            encodings = self.tokenizer.encode_batch_fast([text.join(group) for group in part], add_special_tokens=False)
            for group, encoding in zip(part, encodings):
                ids = np.array(encoding.ids, ID_TYPE)
                ends = np.flatnonzero(ids == number).tolist()
                if len(ends) == len(group) - 1:
                    first = 0
                    for end in [*ends, len(ids)]:
                        yield self.value(ids[first:end])
                        first = end + 1
                else:  # the special token also stands within a piece
                    yield from self._encode(group)

    def __call__(self, texts: list[str]) -> list[Any]:
        pieces = [split_pieces(text) for text in texts]
        if len(self.known) > self.max_pieces:  # the pieces met first are the common ones
            self.known = dict(islice(self.known.items(), self.max_pieces // 2))
        new = list(set(chain.from_iterable(pieces)).difference(self.known))
        self.known.update(zip(new, self._encode_pieces(new)))
        known = self.known.__getitem__
        out = [self.join(map(known, own)) for own in pieces]
        self.rare_space = self.rare_space or any(map(_RARE_SPACE.search, new))
        if self.rare_space:
            whole = [i for i, text in enumerate(texts) if _RARE_SPACE.search(text)]
            for i, value in zip(whole, self._encode([texts[i] for i in whole])):
                out[i] = value
        for piece in new:
            if len(piece) > self.max_chars:
                del self.known[piece]
        return out


def id_bytes(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, ID_TYPE).tobytes()


def piece_counter(path: str) -> PieceTokenizer:
    """Texts to their numbers of tokens, for the tasks of one stage."""
    return _of_stage(("count", path), lambda: PieceTokenizer(path, len, sum))


def piece_encoder(path: str) -> PieceTokenizer:
    """Texts to their ids as bytes, for the tasks of one stage."""
    return _of_stage(("encode", path), lambda: PieceTokenizer(path, id_bytes, b"".join))
