"""Token ids of whole texts, by a public tokenizer file.

The ids are those of the ``tokenizers`` library. Both kinds of tokenizer used
here first cut a text into runs of letters, digits, marks or white space, and
then find the tokens of each run. Most of the library's time goes into the
cutting, so texts of plain characters are cut here, and each new run is given to
the library's model. Runs repeat, so their ids are looked up in a cache. Texts
with unusual characters go to the library whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache

from tokenizers import Tokenizer

# Characters that neither compose nor become several in lower case: Latin without raised digits
# and fractions, Cyrillic, Chinese, Japanese, and general punctuation.
PLAIN = re.compile(
    "[ \\t\\n\\r!-~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u012f\u0131-\u024f\u0400-\u0482\u048a-\u052f"
    "\u2010-\u2027\u2030-\u205e\u3001-\u3006\u3008-\u3020\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5]*+"
)



def _class(kind: Callable[[str], bool]) -> str:
    """A character class of the plain characters of a kind; listed ones are matched faster than described ones."""
    return "[" + "".join(re.escape(char) for char in map(chr, range(0xA000)) if PLAIN.fullmatch(char) and kind(char)) + "]"


# How a text is cut, for tokenizers that keep white space and for those that mark the ends of words instead.
LETTER, MARK = _class(str.isalpha), _class(lambda char: not char.isalnum() and not char.isspace())
SUFFIXES = "'(?:[stmd]|re|ve|ll)"
SPACED_RUN = re.compile(rf" ?{LETTER}++|{SUFFIXES}| ?{MARK}++| ?[0-9]++|\s+(?!\S)|\s+")
ENDED_RUN = re.compile(rf"{LETTER}++|{SUFFIXES}|{MARK}++|[0-9]")

# Byte-level vocabularies write a byte as the character of that number if it is visible, and the others from 256 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SYMBOLS = [chr(b if b in VISIBLE else 256 + sum(x not in VISIBLE for x in range(b))) for b in range(256)]

# Texts on which cutting here has to agree with the library, or it is left to the library.
PROBES = ["Don't 12 x's\nA-b", "É!? _9", " (a) 'LL"]

# Cached runs in a worker process; about 230 bytes each.
CACHE_RUNS = 200_000

# A longer text is encoded in parts of about this many characters, cut before a word.
PART_CHARS = 1_000_000
WORD_START = re.compile(r"(?<=\S) (?=\w)")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str, cache_runs: int = CACHE_RUNS, part_chars: int = PART_CHARS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a process per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        model, self.part_chars = self.tokenizer.model, part_chars
        self.ended = bool(model.end_of_word_suffix)

        @lru_cache(maxsize=cache_runs)
        def run_ids(run: str) -> bytes:
            # Letters are their own symbols, so most runs only have their space replaced.
            usual = run.replace(" ", BYTE_SYMBOLS[32], 1) if run.isascii() and run[-1] > " " else None
            symbols = usual or "".join(map(BYTE_SYMBOLS.__getitem__, run.encode()))
            return array("I", [token.id for token in model.tokenize(symbols)]).tobytes()

        self.run_ids = run_ids
        self.cuts = all(self.ids_by_runs(text) == self.library_ids(text) for text in PROBES)

    def library_ids(self, text: str) -> bytes:
        """The ids of a text, straight from the library."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids_by_runs(self, text: str) -> bytes:
        """The ids of a text of plain characters."""
        runs = ENDED_RUN.findall(text.lower()) if self.ended else SPACED_RUN.findall(text)
        return b"".join(map(self.run_ids, runs))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for NULL or an empty text."""
        return b"".join(
            self.ids_by_runs(part) if self.cuts and PLAIN.fullmatch(part) else self.library_ids(part)
            for part in self._parts(text or "")
        )

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        return map(self.encode, texts)

    def _parts(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > self.part_chars and (cut := WORD_START.search(text, at + self.part_chars)):
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and process."""
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
