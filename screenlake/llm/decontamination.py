"""Find and remove test items in training documents with a suffix automaton of all items."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from screenlake.llm.storage import free_name, saved

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A-Z in lower case, and a space for every other ASCII character that is no digit or letter.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if WORD.fullmatch(bytes([b])) else 32 for b in range(256))

RESULT = "n_words long, spans array<struct<first:long,end:long>>, items array<string>, kept string"


class ItemAutomaton:
    """A generalised suffix automaton: a state for each class of word sequences that end at the same places of the items.

    A window is `window` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window, self.next, self.link, self.longest = window, [{}], [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        order = sorted(range(1, len(self.next)), key=self.longest.__getitem__)
        #: By state: the state of its sequences' last `window` words, and the short items that its sequences end with.
        self.tail, self.endings = [0] * len(self.next), [()] * len(self.next)
        self.items: dict[int, set[str | None]] = {}
        whole: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in items:
            if len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                whole.setdefault(state, []).append((len(words), name))
        for state in order:
            above = self.link[state]
            self.tail[state] = state if self.longest[above] < window else self.tail[above]
            self.endings[state] = (*self.endings[above], *whole.get(state, ()))
        for name, words in items:
            state = 0
            for place, word in enumerate(words, 1):
                state = self.next[state][word]
                if place >= window:
                    self.items.setdefault(self.tail[state], set()).add(name)

    def _state(self, longest: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that `word` leads to, cut so that its longest sequence is one word longer than the given state's."""
        target = self.next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        short = self._state(self.longest[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Runs [first, end) of words that windows cover, and the items whose windows occur."""
        moves, link, longest, window = self.next, self.link, self.longest, self.window
        state = size = 0
        runs: list[tuple[int, int]] = []
        found: set[str | None] = set()
        for end, word in enumerate(words, 1):
            to = moves[state].get(word)
            while to is None and state:
                state = link[state]
                size = longest[state]
                to = moves[state].get(word)
            if to is None:
                continue
            state, size = to, size + 1
            hit = 0
            if size >= window:
                hit = size
                found |= self.items[self.tail[state]]
            for whole, name in self.endings[state]:
                if whole <= size:
                    hit = max(hit, whole)
                    found.add(name)
            if hit:
                runs.append((end - hit, end))
        return merged(runs), found


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def without(text: bytes, normal: bytes, runs: list[tuple[int, int]]) -> str:
    """The text without the given runs of words and what stands between their words."""
    places = [m.span() for m in WORD.finditer(normal)]
    kept, at = [], 0
    for first, end in runs:
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def find_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = 13, item_bytes: int = 1 << 20, overlap: str = "overlap") -> DataFrame:
    """docs with a column, called `overlap` unless told otherwise, of n_words, spans, items and kept.

    Words are runs of digits, letters a-z and non-ASCII characters, with A-Z in lower case. spans are the runs of words
    that occurrences of item windows cover, items the distinct ids of the items they belong to, and kept the text
    without the spans, or null where there are none. A null text has no words, and an item without words never occurs.
    An item without an id hits words but is not listed. Repeated items count once. Documents are judged row by row, so
    repeated rows give equal results.

    Items are held in automata of about item_bytes of text each. Documents stream through one after the other.
    """
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = max(1, math.ceil(total / item_bytes))
    block = F.pmod(F.xxhash64(item_text), F.lit(blocks))
    names = [name for name in docs.columns if name != overlap]
    out = docs.select(*names, F.lit(None).cast(f"struct<{RESULT.replace(' long', ':long').replace(' array', ':array').replace(' string', ':string')}>").alias(overlap))
    for k in range(blocks):
        chosen = [(name, text.encode()) for name, text in items.where(block == k).select(F.col(item_id).cast("string"), item_text).distinct().collect() if text]

        def search(batches: Iterator[pa.RecordBatch], chosen: list[tuple[str | None, bytes]] = chosen) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton([(name, text.translate(NORMAL).split()) for name, text in chosen], window)
            for batch in batches:
                found = []
                for text, before in zip(batch[text_col], batch[overlap]):
                    text = (text.as_py() or "").encode()
                    normal = text.translate(NORMAL)
                    words = normal.split()
                    runs, hits = automaton.matches(words)
                    if before.is_valid:
                        before = before.as_py()
                        runs = merged(runs + [(span["first"], span["end"]) for span in before["spans"]])
                        hits |= set(before["items"])
                    found.append({"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in runs],
                                  "items": sorted(hits - {None}), "kept": without(text, normal, runs) if runs else None})
                yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(found, batch[overlap].type)], [*names, overlap])

        out = out.mapInArrow(search, out.schema)
        if k + 1 < blocks:
            out = saved(out, "overlaps")
    return out


def hit_words(overlap: str = "overlap"):
    """The number of words that item windows cover."""
    return F.aggregate(f"{overlap}.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])


def contaminated(overlap: str = "overlap", share: float = 0.05):
    """Whether windows cover any word and at least this share of them."""
    return (hit_words(overlap) > 0) & (hit_words(overlap) >= F.round(F.lit(share) * F.col(f"{overlap}.n_words"), 6))


def remove_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", share: float = 0.05, max_words: int | None = None,
                      drop: bool = True, **settings) -> DataFrame:
    """docs without the test items: documents over the share of covered words go, or lose the spans if drop is false.

    With max_words, a document with a longer span counts as over the share. Other documents stay as they are. Columns
    are those of docs. `settings` are those of find_test_items.
    """
    overlap = free_name(docs, "overlap")
    found = find_test_items(docs, items, text_col, overlap=overlap, **settings)
    over = contaminated(overlap, share)
    if max_words is not None:
        over |= F.exists(f"{overlap}.spans", lambda span: span["end"] - span["first"] > max_words)
    if drop:
        return found.where(~over).select(*docs.columns)
    return found.withColumn(text_col, F.when(over, F.col(f"{overlap}.kept")).otherwise(F.col(text_col))).select(*docs.columns)
