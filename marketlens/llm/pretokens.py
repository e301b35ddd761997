"""Vocabulary files of byte-level tokenizers, and the split of texts into pre-tokens.

A pre-token is one match of the tokenizer's split pattern; merges never cross
its ends. Vocabulary files are read once, where the job starts, and reach the
tasks as a broadcast of their bytes (a file of one or two megabytes).
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

#: The split pattern of the byte-level vocabularies, in the syntax of `regex` and Rust.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for the standard library, which is faster. It agrees on texts of the
# characters below: ASCII but for the separators 1C-1F, Latin letters, common punctuation.
_LATIN_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"
)
_LATIN_TEXT = re.compile(r"[\x00-\x1b\x20-\x7e\xa0-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf-ɏ"
                         r"‐-‧€]*")

#: Characters of text that are handled together.
GROUP_CHARS = 1 << 20


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def byte_symbols() -> dict[str, int]:
    """The byte for which each printable character stands in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    ascending order, take the characters from code point 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def split_text(text: str) -> list[str]:
    """The pre-tokens of a text, in order; joined, they are the text."""
    if _LATIN_TEXT.fullmatch(text):
        return _LATIN_SPLIT.findall(text)
    # Which of the newest characters are letters depends on the Unicode version, so the
    # tokenizer's own splitter decides.
    from tokenizers.pre_tokenizers import ByteLevel

    found = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in found]


class PieceTable:
    """A result for each pre-token seen, computed for many new ones at a time.

    When it holds ``capacity`` entries, it forgets those that the latest texts do not
    need, which bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], capacity: int = 400_000):
        self.compute, self.capacity, self.known = compute, capacity, {}

    def of(self, texts: list[list[str]]) -> Iterator[list]:
        """For each list of pre-tokens, the list of their results."""
        needed = set().union(*texts)
        if len(self.known) > self.capacity:
            self.known = {piece: self.known[piece] for piece in needed & self.known.keys()}
        new = list(needed.difference(self.known))
        self.known.update(zip(new, self.compute(new), strict=True))
        for pieces in texts:
            yield map(self.known.__getitem__, pieces)


def grouped(texts: Iterable[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Lists of neighbouring texts with about ``chars`` characters together; a longer text is alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
