"""Remove long byte strings that occur more than once, with suffix arrays over the places that could hold one.

Every string of `length` bytes has an anchor: the place in it with the smallest hash of the bytes that follow. Equal
strings have equal anchors, so strings are only compared within an anchor's bytes. The strings of one anchor form a
piece of text. Blocks of documents first exchange hashes of anchors and pieces. That settles anchors that occur once
and pieces that occur again unchanged. The pieces that share an anchor but differ, mostly around edits, are gathered by
anchor, and a suffix array of each shard shows which of their strings repeat. An anchor with very many different
surroundings, such as a common line, would make a shard as large as the corpus. Its strings are spread by their own
hashes instead, of which each block sends every one once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from screenlake.llm import hashing
from screenlake.llm.blocks import buckets_of, unpack
from screenlake.llm.suffix_arrays import permuted_common_prefixes, suffix_array

REPEATED, COMPARE, SPREAD = 1, 2, 4
TWICE, CROWDED = 1, 2
PLACE_BITS = np.uint64(20)


@dataclass
class Pieces:
    """Runs of strings with one anchor: first and last start, the anchor's hash and the hash of the run's bytes."""

    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Pieces by anchor and hash, and where each distinct pair begins in that order."""
        order = np.lexsort((self.hashes, self.anchors))
        a, h = self.anchors[order], self.hashes[order]
        new = np.concatenate([[True], (a[1:] != a[:-1]) | (h[1:] != h[:-1])]) if len(order) else np.zeros(0, bool)
        return order, np.flatnonzero(new)

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """The starts of all strings of the chosen pieces, ascending."""
        chosen = np.sort(chosen)
        sizes = self.last[chosen] - self.first[chosen] + 1
        return np.repeat(self.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def asked(anchors: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted anchors of distinct pieces: which to ask about, and which have more than `many` pieces.

    One piece stands for all of a crowded anchor.
    """
    firsts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else np.zeros(0, np.int64)
    counts = np.diff(np.append(firsts, len(anchors)))
    crowded = np.repeat(counts > many, counts)
    sent = ~crowded
    sent[firsts] = True
    return sent, crowded


def slices(offsets: np.ndarray, step: int, length: int) -> Iterator[tuple[int, int]]:
    """Ranges of bytes that hold each string once. Long rows are cut at places that don't depend on the rows before."""
    start = 0
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start > step:
            if begin > start:
                yield start, begin
                start = begin
            while end - start > step:
                yield start, min(end, start + step + length - 1)
                start += step
    if start < offsets[-1]:
        yield start, int(offsets[-1])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Pieces:
    """The pieces of every string of `length` bytes that lies within one row."""
    sample = 1 << (length.bit_length() - 2)
    width, step = length - sample + 1, (1 << int(PLACE_BITS)) - length
    parts = []
    for base, end in slices(offsets, step, length):
        chunk = data[base:end]
        if len(chunk) < length:
            continue
        grams = hashing.BYTE_CODES[chunk]
        size = 1
        while size < sample:
            grams = grams[:-size] * hashing.powers(size + 1)[size] + grams[size:]
            size *= 2
        grams = hashing.mixed(grams)
        low = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size * 2 <= width:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if size < width:
            low = np.minimum(low[: len(low) - width + size], low[width - size :])
        places = (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        at = np.arange(base, base + len(places))
        ends = np.repeat(offsets[1:], np.diff(np.clip(offsets, base, base + len(places))))
        whole = np.flatnonzero(at + length <= ends)
        if not len(whole):
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(places[whole]) != 0) | (np.diff(whole) != 1)]))
        last = np.append(new[1:], len(whole)) - 1
        parts.append((at[whole[new]], at[whole[last]], grams[places[whole[new]]]))
    if not parts:
        nothing = np.zeros(0, np.int64)
        return Pieces(nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64))
    first, last, anchors = (np.concatenate(x) for x in zip(*parts))
    return Pieces(first, last, anchors, hashing.spans(data, first, last + length))


def codes_of(answers: pa.Table) -> np.ndarray:
    """The codes that all buckets give a block, in the order of what it asked."""
    return np.frombuffer(b"".join(answers.sort_by("bucket")["codes"].to_pylist()), np.uint8)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                          block_bytes: int = 4 << 20, many: int = 100) -> DataFrame:
    """Per document: its id, the bytes that are left, n_bytes, n_removed and n_spans, the number of removed runs.

    A byte goes when a string of `length` UTF-8 bytes covers it that also starts anywhere else, in the same document or
    another. No occurrence is spared. Strings are judged on the input and never cross documents. What is left may
    cut through a character, so it is binary. Null counts as empty. Repeated rows and rows without an id are documents
    like any other. Other columns are ignored. Strings around an anchor with more than `many` different surroundings are
    compared by hash.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def piece_codes(anchors: np.ndarray, answers: pa.Table) -> np.ndarray:
        """The codes for a block's distinct pieces, in their order."""
        return codes_of(answers)[np.cumsum(asked(anchors, many)[0]) - 1]

    def spread(order: np.ndarray, new: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """All pieces with the code SPREAD, repeated ones included."""
        return order[np.repeat(codes == SPREAD, np.diff(np.append(new, len(order))))]

    def announce(table: pa.Table) -> pa.Table:
        found = pieces(*hashing.utf8(table["text"]), length)
        order, new = found.distinct()
        anchors, hashes = found.anchors[order[new]], found.hashes[order[new]]
        sent, crowded = asked(anchors, many)
        flags = ((np.diff(np.append(new, len(order))) > 1) * TWICE + crowded * CROWDED).astype(np.uint8)[sent]
        anchors, hashes = anchors[sent], hashes[sent]
        cuts = buckets_of(anchors, blocks)
        kept = np.flatnonzero(np.diff(cuts))
        packed = lambda x: pa.array([x[cuts[k] : cuts[k + 1]].tobytes() for k in kept], pa.binary())
        return pa.table({"bucket": kept, "block": np.full(len(kept), table["block"][0].as_py()),
                         "anchors": packed(anchors), "hashes": packed(hashes), "flags": packed(flags)})

    def settle(table: pa.Table) -> pa.Table:
        """A code for each piece of each block.

        REPEATED if it occurs again as it is, COMPARE if its bytes are needed, SPREAD if its strings' hashes are.
        """
        parts = unpack(table["anchors"], np.uint64)
        anchors = np.concatenate(parts)
        hashes, flags = np.concatenate(unpack(table["hashes"], np.uint64)), np.concatenate(unpack(table["flags"], np.uint8))
        order = np.lexsort((hashes, anchors))
        a, h = anchors[order], hashes[order]
        new_anchor = np.concatenate([[True], a[1:] != a[:-1]])
        new = new_anchor | np.concatenate([[True], h[1:] != h[:-1]])
        piece, anchor = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
        repeated = (np.bincount(piece) > 1) | np.logical_or.reduceat(flags[order] & TWICE > 0, np.flatnonzero(new))
        anchor_of = anchor[new]
        differing = (np.bincount(anchor_of) > 1) & (np.bincount(anchor_of, ~repeated) > 0)
        crowded = (np.bincount(anchor_of) > many) | np.logical_or.reduceat(flags[order] & CROWDED > 0, np.flatnonzero(new_anchor))
        codes = np.empty(len(order), np.uint8)
        codes[order] = np.where(crowded[anchor], SPREAD, repeated[piece] * REPEATED + (new & differing[anchor]) * COMPARE)
        answers = np.split(codes, np.cumsum([len(part) for part in parts])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "anchor": np.zeros(len(parts), np.int64),
                         "hash": np.zeros(len(parts), np.int64), "codes": pa.array([x.tobytes() for x in answers], pa.binary())})

    def gather(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = hashing.utf8(table["text"])
        found = pieces(data, offsets, length)
        order, new = found.distinct()
        codes = piece_codes(found.anchors[order[new]], answers)
        sent = order[new[(codes & COMPARE) > 0]]
        alone = (codes[(codes & COMPARE) > 0] & REPEATED) == 0
        texts = [data[a:b].tobytes() for a, b in zip(found.first[sent], found.last[sent] + length)]
        starts = found.strings(spread(order, new, codes))
        strings, counts = np.unique(hashing.spans(data, starts, starts + length), return_counts=True)
        cuts = buckets_of(strings, blocks)
        kept = np.flatnonzero(np.diff(cuts))
        packed = lambda x: [x[cuts[k] : cuts[k + 1]].tobytes() for k in kept]
        none, nothing = np.zeros(len(kept), np.int64), [None] * len(sent)
        # Hashes of strings go to buckets below zero.
        return pa.table({"bucket": np.concatenate([(found.anchors[sent] % np.uint64(blocks)).astype(np.int64), -1 - kept]),
                         "block": np.full(len(sent) + len(kept), table["block"][0].as_py()),
                         "anchor": np.concatenate([found.anchors[sent].view(np.int64), none]),
                         "hash": np.concatenate([found.hashes[sent].view(np.int64), none]),
                         "alone": np.concatenate([alone, none > 0]), "text": pa.array(texts + packed(strings), pa.binary()),
                         "twice": pa.array(nothing + packed(counts > 1), pa.binary())})

    def recurring(table: pa.Table) -> pa.Table:
        """For each string hash of each block, whether the string occurs again."""
        parts = unpack(table["text"], np.uint64)
        number = np.unique(np.concatenate(parts), return_inverse=True)[1]
        again = (np.bincount(number) > 1) | (np.bincount(number, np.concatenate(unpack(table["twice"], bool))) > 0)
        answers = np.split(again[number], np.cumsum([len(part) for part in parts])[:-1])
        return pa.table({"block": table["block"], "bucket": pc.subtract(table["bucket"], 1), "anchor": table["anchor"],
                         "hash": table["hash"], "codes": pa.array([x.tobytes() for x in answers], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        """For pieces that occur once: a bit for each string, whether it occurs in another piece of the shard."""
        if table["bucket"][0].as_py() < 0:
            return recurring(table)
        data, offsets = hashing.utf8(table["text"])
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        text = np.zeros(len(data) + len(starts), np.uint16)
        text[np.arange(len(data)) + np.repeat(np.arange(len(starts)), np.diff(offsets))] = data.astype(np.uint16) + 1
        before, shared = permuted_common_prefixes(text, suffix_array(text))
        found = shared >= length
        found[before[found]] = True
        alone = np.flatnonzero(table["alone"].to_numpy(zero_copy_only=False))
        sizes = np.diff(offsets) - length + 1
        bits = [np.packbits(found[starts[k] : starts[k] + sizes[k]]).tobytes() for k in alone]
        table = table.take(pa.array(alone))
        return pa.table({"block": table["block"], "bucket": np.full(len(alone), -1), "anchor": table["anchor"],
                         "hash": table["hash"], "codes": pa.array(bits, pa.binary())})

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = hashing.utf8(table["text"])
        found = pieces(data, offsets, length)
        order, new = found.distinct()
        buckets = answers["bucket"].to_numpy()
        codes = piece_codes(found.anchors[order[new]], answers.filter(pa.array(buckets >= 0)))
        all_codes = np.empty(len(order), np.uint8)
        all_codes[order] = np.repeat(codes, np.diff(np.append(new, len(order))))
        starts, ends = [found.first[(all_codes & REPEATED) > 0]], [found.last[(all_codes & REPEATED) > 0] + length]
        strings = found.strings(spread(order, new, codes))
        if len(strings):
            number = np.unique(hashing.spans(data, strings, strings + length), return_inverse=True)[1]
            far = answers.filter(pa.array(buckets < -1))
            again = strings[codes_of(far.set_column(1, "bucket", pa.array(-buckets[buckets < -1])))[number] > 0]
            starts.append(again)
            ends.append(again + length)
        compared = answers.filter(pa.array(buckets == -1))
        sent = order[new[(codes & COMPARE > 0) & (codes & REPEATED == 0)]]
        where = dict(zip(zip(found.anchors.view(np.int64)[sent].tolist(), found.hashes.view(np.int64)[sent].tolist()), sent))
        for a, h, bits in zip(*(compared[c].to_pylist() for c in ("anchor", "hash", "codes"))):
            k = where[a, h]
            hits = found.first[k] + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=found.last[k] - found.first[k] + 1))
            starts.append(hits)
            ends.append(hits + length)
        gone = hashing.covered(np.concatenate(starts), np.concatenate(ends), len(data))
        kept, removed, runs = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            out = gone[a:b]
            removed.append(int(out.sum()))
            runs.append(int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()) if removed[-1] else 0)
            kept.append((data[a:b][~out] if removed[-1] else data[a:b]).tobytes())
        return pa.table({"id": table["id"], "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(offsets),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())})

    answer = "block long, bucket long, anchor long, hash long, codes binary"
    settled = (rows.groupBy("block").applyInArrow(announce, "bucket long, block long, anchors binary, hashes binary, flags binary")
               .groupBy("bucket").applyInArrow(settle, answer))
    compared = (rows.groupBy("block").cogroup(settled.groupBy("block"))
                .applyInArrow(gather, "bucket long, block long, anchor long, hash long, alone boolean, text binary, twice binary")
                .groupBy("bucket").applyInArrow(compare, answer))
    kind = dict(rows.dtypes)["id"]
    cleaned = rows.groupBy("block").cogroup(settled.unionByName(compared).groupBy("block")).applyInArrow(
        clean, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    return cleaned.withColumnRenamed("id", id_col)
