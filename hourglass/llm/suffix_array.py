"""Suffix arrays by induced sorting, in whole-array steps, and the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np

from hourglass.llm.textbytes import mix, powers


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Per suffix, whether it sorts before the suffix one further on; the last one, a unique least symbol, does."""
    step = np.diff(text.astype(np.int32))
    differs = np.where(step != 0, np.arange(len(step)), len(step))
    upcoming = np.minimum.accumulate(differs[::-1])[::-1]
    return np.append(step[upcoming] > 0, True)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from that of the leftmost smaller ones (sorted by first symbol at least).

    Each suffix puts the one before it into the next free place of its first symbol: larger suffixes from the front in a rising pass, smaller ones
    from the back in a falling pass. All suffixes that are ready in a bucket move in one step.
    """
    ends = np.cumsum(np.bincount(text))
    starts = ends - np.bincount(text)
    order = np.full(len(text), -1, dtype=np.int64)
    seeds = np.searchsorted(text[leftmost], np.arange(len(ends) + 1))
    front, back = starts.copy(), ends.copy()

    def push(ready: np.ndarray, kind: bool) -> None:
        before = ready[ready > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            symbols = text[before]
            by = np.argsort(symbols, kind="stable")  # a radix sort, as symbols have 16 bits
            before, symbols = before[by], symbols[by]
            heads = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            counts = np.diff(heads, append=len(symbols))
            place = np.arange(len(symbols)) - np.repeat(heads, counts)
            order[back[symbols] - 1 - place if kind else front[symbols] + place] = before
            (back if kind else front)[symbols[heads]] += -counts if kind else counts

    for c in range(len(ends)):
        done = starts[c]
        while done < front[c]:
            done, ready = front[c], order[done : front[c]]
            push(ready, False)
        push(leftmost[seeds[c] : seeds[c + 1]], False)
    for c in range(len(ends) - 1, -1, -1):
        done = ends[c]
        while done > back[c]:
            done, ready = back[c], order[back[c] : done][::-1]
            push(ready, True)
        push(order[starts[c] : front[c]][::-1], True)
    order[0] = len(text) - 1
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` symbols at least. Symbols have 16 bits; the last must be 0 and the only 0."""
    text = text.astype(np.uint16)
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    lengths = np.diff(leftmost, append=len(text))
    place = np.arange(leftmost[0], len(text)) - np.repeat(leftmost, lengths)
    pieces = mix(np.add.reduceat(mix(text[leftmost[0] :].astype(np.uint64)) * powers(int(lengths.max()) + 1)[place + 1], leftmost - leftmost[0]))
    pieces = mix(pieces + text[np.append(leftmost[1:], len(text) - 1)].astype(np.uint64)) + lengths.astype(np.uint64)

    order = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    which = np.full(len(text), -1)
    which[leftmost] = np.arange(len(leftmost))
    sorted_pieces = which[order]
    sorted_pieces = sorted_pieces[sorted_pieces >= 0]
    names = np.empty(len(leftmost), dtype=np.int64)
    names[sorted_pieces] = np.cumsum(np.diff(pieces[sorted_pieces], prepend=pieces[sorted_pieces[0]]) != 0)
    reach = 1  # pieces that a name covers; each has two symbols or more
    while names.max() < len(names) - 1 and 2 * reach < 2 * depth:
        further = np.zeros(len(names), dtype=np.int64)
        further[: max(len(names) - reach, 0)] = names[reach:] + 1
        names = np.unique(names * (len(names) + 1) + further, return_inverse=True)[1]
        reach *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")])


def longest_repeats(text: np.ndarray, depth: int) -> np.ndarray:
    """Per place, how many symbols from there on also occur from another place on, counted up to ``depth`` at least."""
    order = suffix_array(text, depth)
    grams, width = [mix(text.astype(np.uint64))], 1
    while 2 * width <= depth and len(grams[-1]) > width:
        last = grams[-1]
        grams.append(mix(last[: len(last) - width] * np.uint64(0x9E3779B97F4A7C15) + last[width:]))
        width *= 2
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), dtype=np.int64)
    for gram in reversed(grams):
        i, j = a + common, b + common
        fits = np.maximum(i, j) < len(gram)
        common += np.where(fits & (gram[np.minimum(i, len(gram) - 1)] == gram[np.minimum(j, len(gram) - 1)]), width, 0)
        width //= 2
    out = np.zeros(len(text), dtype=np.int64)
    out[b] = common
    out[a] = np.maximum(out[a], common)
    return out
