"""Token ids of whole texts by a vocabulary that drops white space, looked up word by word.

Such a vocabulary never joins what white space parts, so the ids of a text are
those of its words in a row. A worker encodes each word once and then looks it
up, as most of a corpus consists of words met before.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

LETTERS = "".join(chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(c).isalpha())
LETTERS_THEN_SIGNS = re.compile(rf"([{LETTERS}]+)([!-/:-@\[-`{{-~]*)")
WORDS_IN_MEMORY = 400_000


class WordIds(dict):
    """Ids of the words met lately, by their UTF-8 bytes.

    Ids are little-endian numbers of ``width`` bytes: two if the whole vocabulary fits, else four.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.type = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.type).itemsize
        # How the vocabulary writes a letter before it merges: lower case, one sign for each byte.
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.written = str.maketrans({x: parts.pre_tokenize_str(normal.normalize_str(x))[0][0] for x in LETTERS})
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self[word] = self.encode(word.decode())
        else:
            self[word] = ids
        return ids

    def encode(self, word: str) -> bytes:
        parts = LETTERS_THEN_SIGNS.fullmatch(word)
        if parts is None:
            return array(self.type, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        letters, signs = parts.groups()
        if signs:  # letters and signs never merge
            return self[letters.encode()] + self[signs.encode()]
        return array(self.type, [token.id for token in self.tokenizer.model.tokenize(letters.translate(self.written))]).tobytes()

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole text, given in UTF-8."""
        if len(self) > WORDS_IN_MEMORY:  # words not met again before the next time are forgotten
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))  # bytes part at ASCII white space only


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The vocabulary in a file, loaded once in each worker."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]
