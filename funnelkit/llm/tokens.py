"""Token ids of texts, by a public tokenizer loaded in the tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

#: Distinct runs whose ids a Python worker remembers; beyond it, only those in use stay.
REMEMBERED = 250_000
#: Characters of text whose runs are looked up together.
TAKEN_CHARS = 1 << 20
#: Runs of letters and of anything else but blanks, where every tokenizer served
#: here starts a new token. Apostrophes and rarer letters may join across them.
RUNS = re.compile(r"[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ ]+")
LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
JOINING = re.compile(r"['ªµº\u0100-\U0010ffff]")


class WordTokenizer:
    """Packed ids of texts, encoding each distinct run of characters once.

    For tokenizers that lower-case, drop white space and keep letters apart
    from other characters, so that the ids of a text are those of its runs.
    Words with a character that may join runs, or with a mark of the
    tokenizer's own, such as the end of a text, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        marks = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([JOINING.pattern, *[f"(?i:{m})" for m in marks]]))
        # How the model writes each letter of a run.
        letters = [c for c in map(chr, range(0x61, 0x100)) if LETTERS.fullmatch(c)]
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): spelled(c)[0][0] for c in letters}
        self.runs: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        """The runs of a text, and its words that are encoded whole."""
        text = text.replace("\n", " ")
        found: list[str] = []
        done = 0
        for joint in self.whole.finditer(text):
            if joint.start() < done:  # in the same word as the last one
                continue
            start = max(done, text.rfind(" ", done, joint.start()) + 1)
            end = text.find(" ", joint.end())
            end = len(text) if end < 0 else end
            found += RUNS.findall(text[done:start].lower())
            found.append(text[start:end])
            done = end
        return found + RUNS.findall(text[done:].lower())

    def _learn(self, new: Iterable[str]) -> None:
        mixed = []
        for run in new:
            if LETTERS.fullmatch(run):  # a single piece already
                ids = [t.id for t in self.tokenizer.model.tokenize(run.translate(self.spelling))]
                self.runs[run] = np.array(ids, self.kind).tobytes()
            else:
                mixed.append(run)
        encoded = self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)
        for run, found in zip(mixed, encoded, strict=True):
            self.runs[run] = np.array(found.ids, self.kind).tobytes()

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text. Texts are taken some at a time, and the new
        runs among them encoded together, which costs far less than text by text."""
        taken: list[str] = []
        size = 0
        for text in texts:
            taken.append(text)
            size += len(text)
            if size >= TAKEN_CHARS:
                yield from self._encoded(taken)
                taken, size = [], 0
        yield from self._encoded(taken)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        used = set().union(*split)
        self._learn(used.difference(self.runs))
        encoded = [b"".join(map(self.runs.__getitem__, runs)) for runs in split]
        if len(self.runs) > REMEMBERED:
            self.runs = {run: self.runs[run] for run in used}
        return encoded


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer in ``path``, kept for later tasks of the same worker."""
    return WordTokenizer(path)
