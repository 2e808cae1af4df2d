"""Quality rules with labelled lines: is a document mostly content or mostly boilerplate?

Plain counts come first. Then a linear-chain conditional random field, learnt from a small table of
labelled documents, reads a document's lines in order; Viterbi decoding gives the likeliest sequence of
labels. A document stays if enough of its words stand in lines of content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Lines of short documents, made up for training: content (+) and boilerplate (-).
LABELLED_DOCUMENTS = [
    """+The old ferry left the harbour before sunrise, with eleven people and a goat on board.
+Nobody spoke. The engine was loud enough for all of them.
+When the fog lifted, the island lay straight ahead.""",
    """-Home | News | Sport | Weather | Shop | Contact
-Share * Tweet * Mail * Print
+How to repot a fern
+Take the plant out of its pot and shake the old soil from the roots.
+Put it in a larger pot, fill up with fresh soil and water it well.
-© 2019 | Imprint | Privacy | Terms | Cookies
-Home | News | Sport | Weather | Shop | Contact""",
    """-BUY NOW!! BEST PRICES!! LIMITED OFFER!! CLICK HERE!!
-FREE SHIPPING!! ORDER TODAY!! DO NOT MISS IT!!
-BUY NOW!! BEST PRICES!! LIMITED OFFER!! CLICK HERE!!""",
    """+Chapter Two
+"Did you lock the door?" she asked.
+"Yes."
+"And the window?"
+He said nothing, put down his cup and went back up the stairs.""",
    """-cheap### watches$$$ online%%% best&&& deal*** now### here$$$ free%%% gift&&& win***
-loan$$$ fast%%% cash&&& today*** apply### easy$$$ terms%%% no&&& checks***
-casino*** bonus### play$$$ spin%%% jackpot&&&""",
    """+Die Brücke wurde im Jahr 1887 gebaut und nach dem Krieg erneuert.
+Heute fahren dort täglich 14 000 Autos, im Sommer auch mehr.
+Licensed under CC BY-SA 4.0.""",
    """-Login | Register | Cart (0) | Help
-Red | Blue | Green | Black | White
-S | M | L | XL | XXL
-Add to cart > Checkout > Pay
-<< Back | Next >>""",
    """+Il pleuvait depuis trois jours. La rivière montait lentement, et le maire restait devant la mairie.
+Les enfants regardaient l'eau.
+Personne ne savait quoi faire, alors on attendit.
-Accueil | Actualités | Contact | Plan du site""",
    """+Ingredients: 200 g flour, 2 eggs, 1 pinch of salt.
+Mix everything and let it rest for half an hour.
+Bake at 180 degrees until the top is brown.
-SUBSCRIBE!! LIKE!! SHARE!! COMMENT!!""",
    """+NASA said on Tuesday that the probe had sent its first pictures.
+The data will be free for all to use.
+All rights reserved.
+La sonda tardará siete años en llegar, según los ingenieros del proyecto.""",
    """-> > > forum > general > off topic > page 12
-[quote] | [reply] | [report] | #48213
+I had the same problem with my bike. The chain was too long, so I took out two links.
-[quote] | [reply] | [report] | #48214
+Thanks, that worked for me too!""",
]

_LETTER, _UPPER, _DIGIT, _SYMBOL, _SHOUT, _SPACE, _BREAK, _RULED = (1 << i for i in range(8))
#: Characters that the plain rules count as symbols, and others that are rare in prose.
RULED_SYMBOLS, _OTHER_SYMBOLS = "#*$%&|<>", "[]{}=+_/\\~^@©"
_TRAITS = ("one", "symbols", "capitals", "shouts", "digits", "short", "again")
_RUN = 3  # words in a run that counts as repeated


def _character_kinds() -> np.ndarray:
    """What each character below U+10000 is, as flags; characters above count as the last of them."""
    kinds = np.zeros(1 << 16, np.uint8)
    for code in range(len(kinds)):
        c = chr(code)
        kinds[code] = (_LETTER * c.isalpha() | _UPPER * c.isupper() | _DIGIT * c.isdigit() | _SHOUT * (c == "!")
                       | _SYMBOL * (c in RULED_SYMBOLS + _OTHER_SYMBOLS) | _RULED * (c in RULED_SYMBOLS)
                       | _SPACE * (c == " " or "\t" <= c <= "\r") | _BREAK * (c == "\n"))
    return kinds


class _Text:
    """One text's lines, their traits, and the counts that the plain rules need."""

    def __init__(self, text: str | None, kinds: np.ndarray):
        text = text or ""
        codes = np.frombuffer((text + "\n").encode("utf-32-le", "replace"), np.uint32)
        kind = kinds[np.minimum(codes, len(kinds) - 1)]
        ends = np.flatnonzero(kind & _BREAK)
        starts = np.concatenate([[0], ends[:-1] + 1])
        count = lambda flags: np.add.reduceat(flags, starts, dtype=np.int64)
        spaces = (kind & _SPACE) > 0
        self.line_words = count(np.concatenate([[True], spaces[:-1]]) & ~spaces)
        solid = count(~spaces)
        self.n_words, self.word_chars = int(self.line_words.sum()), int(solid.sum())
        self.n_symbols = int(np.count_nonzero(kind & _RULED))
        letters, words = np.maximum(count((kind & _LETTER) > 0), 1), np.maximum(self.line_words, 1)
        earlier: set[str] = set()
        again = np.array([line in earlier or bool(earlier.add(line)) for line in text.split("\n")]) & (self.line_words > 0)
        self.n_dup_lines = int(again.sum())
        self.traits = np.column_stack([
            np.ones(len(starts)), np.minimum(count((kind & _SYMBOL) > 0) / words, 1),
            count((kind & _UPPER) > 0) / letters, np.minimum(count((kind & _SHOUT) > 0) / words, 1),
            count((kind & _DIGIT) > 0) / np.maximum(solid, 1), self.line_words <= 3, again]).astype(float)


def repeated_run_words(text: str | None) -> int:
    """Words in runs of three that occur at least twice in the text, each word counted once."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for word in (text or "").encode("utf-8", "replace").split()], np.int64)
    if len(words) <= _RUN:
        return 0
    runs = words[:-2] * len(numbers) + words[1:-1]
    runs = np.unique(runs, return_inverse=True)[1] * len(numbers) + words[2:]
    _, which, often = np.unique(runs, return_inverse=True, return_counts=True)
    covered, found = np.zeros(len(words), bool), often[which] > 1
    for i in range(_RUN):
        covered[i:len(found) + i] |= found
    return int(covered.sum())


@dataclass
class LineTagger:
    """A conditional random field with the labels boilerplate (0) and content (1)."""

    weights: np.ndarray  # traits x labels
    moves: np.ndarray    # label x next label

    @classmethod
    def fit(cls, documents: list[tuple[np.ndarray, np.ndarray]], rounds: int = 400, rate: float = 0.5,
            decay: float = 0.01) -> LineTagger:
        """Learn from ``(traits, labels)`` of each document's lines, by gradient ascent on the likelihood."""
        tagger = cls(np.zeros((len(_TRAITS), 2)), np.zeros((2, 2)))
        lines = sum(len(labels) for _, labels in documents)
        for _ in range(rounds):
            by_trait, by_move = -decay * lines * tagger.weights, -decay * lines * tagger.moves
            for traits, labels in documents:
                single, double = tagger._marginals(traits)
                by_trait += traits.T @ (np.eye(2)[labels] - single)
                np.add.at(by_move, (labels[:-1], labels[1:]), 1)
                by_move -= double
            tagger.weights, tagger.moves = tagger.weights + rate * by_trait / lines, tagger.moves + rate * by_move / lines
        return tagger

    def _marginals(self, traits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label in each line, and the expected number of each move."""
        emit, move = np.exp(traits @ self.weights), np.exp(self.moves)
        ahead, behind = emit.copy(), np.ones_like(emit)
        for i in range(1, len(emit)):
            ahead[i] *= ahead[i - 1] @ move
            ahead[i] /= ahead[i].sum()
        for i in range(len(emit) - 2, -1, -1):
            behind[i] = move @ (emit[i + 1] * behind[i + 1])
            behind[i] /= behind[i].sum()
        single = ahead * behind
        pairs = ahead[:-1, :, None] * move * (emit * behind)[1:, None, :]
        return single / single.sum(axis=1, keepdims=True), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def decode(self, traits: np.ndarray) -> np.ndarray:
        """The likeliest sequence of labels (Viterbi); of equal ones, that with more content at the end."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        came: list[tuple[bool, bool]] = []
        zero = one = 0.0
        for i, (emit0, emit1) in enumerate((traits @ self.weights).tolist()):
            if i:
                came.append((one + to0 >= zero + stay0, one + stay1 >= zero + to1))
                zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1)
            zero, one = zero + emit0, one + emit1
        labels = [one >= zero]
        for back in reversed(came):
            labels.append(back[labels[-1]])
        return np.array(labels[::-1])


def labelled_lines() -> list[tuple[np.ndarray, np.ndarray]]:
    """Traits and labels of the lines of :data:`LABELLED_DOCUMENTS`."""
    kinds, found = _character_kinds(), []
    for document in LABELLED_DOCUMENTS:
        lines = document.split("\n")
        found.append((_Text("\n".join(line[1:] for line in lines), kinds).traits,
                      np.array([int(line[0] == "+") for line in lines])))
    return found


def judge_lines(spark: SparkSession, text: Column, least_words: int = 50, most_repeated: int = 50,
                least_content: float = 0.5) -> Column:
    """A struct of a text's counts and verdict.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` count what the plain rules look at.
    ``base_failed`` holds for fewer than ``least_words`` words, or when more than ``most_repeated`` in a
    hundred stand in repeated runs. ``content_share`` is the share of words in lines of content (0 without
    words). ``kept`` holds if the plain rules pass and that share is at least ``least_content``. A null text
    counts as empty and fails.
    """
    shared = spark.sparkContext.broadcast((LineTagger.fit(labelled_lines()), _character_kinds()))

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, content_share double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        tagger, kinds = shared.value
        rows = []
        for text in texts:
            read, repeated = _Text(text, kinds), repeated_run_words(text)
            failed = read.n_words < least_words or 100 * repeated > most_repeated * read.n_words
            content = int(read.line_words[tagger.decode(read.traits)].sum()) / max(read.n_words, 1)
            rows.append((read.n_words, read.word_chars, read.n_symbols, read.n_dup_lines, repeated, failed, content,
                         not failed and content >= least_content))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "content_share", "kept"])

    return judge(text)
