"""Token ids of whole texts, by any tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os
import string
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tablemigrate.llm.words import split_words, spread

DEFAULT_FILE = "word_bpe_49k.json"
#: Distinct words whose ids one Python worker remembers.
REMEMBERED = 150_000


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a file; it stays for later batches and tasks."""
    return Encoder(path)


class Encoder:
    """Encodes whole texts, without special tokens.

    A tokenizer that drops white space and never joins what stands on either side of it
    gives a text the ids of its words in turn, so each distinct word is encoded once.
    Any other tokenizer gets the texts as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"].get("end_of_word_suffix")
        first = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        self.by_word = bool(suffix) and first.get("behavior") == "Removed" and first.get("invert") is True
        if self.by_word:
            self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
            for token, number in self.tokenizer.get_vocab().items():
                self.ends[number] = token.endswith(suffix)
        # Words in lower case that these steps leave as they are go to the same model without them.
        self.direct = None
        letters_stay_together = "[\\p{L}]+" in (first.get("pattern") or {}).get("Regex", "")
        own_tokens = [t["content"] for t in spec.get("added_tokens") or []]
        if self.by_word and letters_stay_together and spec.get("normalizer") == LOWERING and not any(map(str.isalpha, own_tokens)):
            self.direct = Tokenizer(self.tokenizer.model)
            self.direct.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}

    def _batch(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words.

        Words of letters only are encoded by the hundred: each is one unit for the
        tokenizer, and the last token of a unit is marked as such.
        """
        simple, plain, rest = [], [], []
        for w in words:
            (rest if not one_unit(w) else simple if self.direct and is_lower_latin(w) else plain).append(w)
        for some, tokenizer in ((simple, self.direct), (plain, self.tokenizer)):
            groups = [some[i : i + 200] for i in range(0, len(some), 200)]
            for group, ids in zip(groups, self._batch([" ".join(g) for g in groups], tokenizer), strict=True):
                cuts = ((np.flatnonzero(self.ends[np.frombuffer(ids, np.uint32)]) + 1) * 4).tolist()
                if len(cuts) == len(group):
                    self.known.update((w, ids[i:j]) for w, i, j in zip(group, [0, *cuts], cuts, strict=False))
                else:
                    rest += group
        self.known.update(zip(rest, self._batch(rest), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin (one more entry than texts)."""
        if not self.by_word:
            found = self._batch(texts.to_pylist())
            return np.frombuffer(b"".join(found), np.uint32), np.cumsum([0, *map(len, found)]) // 4
        starts, codes, distinct = split_words(texts)
        # Closing punctuation is a unit of its own after a letter, so stems repeat more often.
        stems = [s if one_unit(s := w.rstrip(TAIL)) else w for w in distinct]
        tails = [w[len(s) :] for s, w in zip(stems, distinct, strict=True)]
        if self.direct:
            stems = [s.lower() if s.isascii() and s.isalpha() else s for s in stems]
        units = {*stems, *tails}
        if len(self.known) > REMEMBERED:  # words that are still in use are the likeliest to come again
            self.known = {w: self.known[w] for w in units if w in self.known}
        self._learn([w for w in units if w not in self.known])
        pieces = [self.known[s] + self.known[t] for s, t in zip(stems, tails, strict=True)]
        begins = np.cumsum([0, *map(len, pieces)]) // 4
        ids, at = spread(codes, begins, np.frombuffer(b"".join(pieces), np.uint32))
        return ids, at[starts]


#: ASCII punctuation but for the apostrophe, which can bind to letters.
TAIL = string.punctuation.replace("'", "")


#: Steps before the model that only compose letters, join white space and lower the case.
LOWERING = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}


def is_lower_latin(word: str) -> bool:
    """Whether a word of letters is in lower case already, and of characters that never combine."""
    return max(word) <= "ÿ" and word == word.lower()


def one_unit(word: str) -> bool:
    """Whether a word is made of letters only, also once it is composed and in lower case."""
    return word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha())
