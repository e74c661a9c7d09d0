"""Canonical, length-limited Huffman codes for integer symbols, packed and unpacked with numpy."""

from __future__ import annotations

import numpy as np

MARK_EVERY = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol's code in the best prefix code with no code over ``limit`` (package-merge); 0 if unused."""
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << limit:
        raise ValueError(f"{len(symbols)} symbols need codes of more than {limit} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) == 1:
        lengths[symbols] = 1
    if len(symbols) < 2:
        return lengths
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    coins = counts[symbols].astype(np.float64)
    packages, is_coin = np.empty(0), []
    for _ in range(limit):
        level = np.concatenate([coins, packages])
        order = np.argsort(level, kind="stable")
        is_coin.append(order < len(coins))
        level = level[order]
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken, depth = 2 * len(symbols) - 2, np.zeros(len(symbols), np.int64)
    for level in reversed(is_coin):
        n_coins = int(level[:taken].sum())
        depth[:n_coins] += 1
        taken = 2 * (taken - n_coins)
    lengths[symbols] = depth
    return lengths


class Code:
    """The canonical code of a table of lengths: codes ascend by length, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.limit = max(1, int(lengths.max(initial=1)))
        used = np.flatnonzero(lengths)
        used = used[np.lexsort((used, lengths[used]))]
        widths = np.int64(1) << (self.limit - self.lengths[used])
        starts = np.cumsum(widths) - widths
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = starts >> (self.limit - self.lengths[used])
        self._symbol = np.zeros(1 << self.limit, np.int64)  # by the next ``limit`` bits
        self._symbol[: widths.sum()] = np.repeat(used, widths)

    def pack(self, symbols: np.ndarray, counts: np.ndarray, mark_every: int = MARK_EVERY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Several sequences, of ``counts`` symbols each, as bits that start at a whole byte.

        Returns the bytes, how many each sequence has, and the bit offset, within its
        sequence, of every ``mark_every``-th symbol.
        """
        if not len(symbols):
            return np.empty(0, np.uint8), np.zeros(len(counts), np.int64), np.empty(0, np.uint32)
        sizes = self.lengths[symbols]
        before = np.concatenate([[0], np.cumsum(sizes)])
        last = np.cumsum(counts)
        bits = before[last] - before[last - counts]
        n_bytes = (bits + 7) // 8
        within = before[:-1] - np.repeat(before[last - counts], counts)
        starts = within + np.repeat((np.cumsum(n_bytes) - n_bytes) * 8, counts)
        word, place = starts >> 6, starts & 63
        shift = 64 - place - sizes
        codes = self.codes[symbols]
        high = np.where(shift >= 0, codes << np.maximum(shift, 0).astype(np.uint64), codes >> np.maximum(-shift, 0).astype(np.uint64))
        out = np.zeros(int(n_bytes.sum()) // 8 + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(high, first)
        over = np.flatnonzero(shift < 0)  # one symbol at most runs over the end of each 64 bits
        out[word[over] + 1] |= codes[over] << (64 + shift[over]).astype(np.uint64)
        marked = (np.arange(len(symbols)) - np.repeat(last - counts, counts)) % mark_every == 0
        return out.astype(">u8").view(np.uint8)[: int(n_bytes.sum())], n_bytes, within[marked].astype(np.uint32)

    def unpack(self, data: bytes, marks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Symbols read from several marks side by side: ``counts[i]`` of them from bit ``marks[i]`` on."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
        out = np.zeros((int(counts.max(initial=0)), len(marks)), np.int64)
        order = np.argsort(-counts, kind="stable")  # those still open are always the first ones
        at, left = marks[order].astype(np.int64), counts[order]
        mask = np.uint64((1 << self.limit) - 1)
        for step in range(len(out)):
            n = int(np.searchsorted(-left, -step, side="left"))
            place = at[:n]
            byte = place >> 3
            window = (raw[byte] << np.uint64(24)) | (raw[byte + 1] << np.uint64(16)) | (raw[byte + 2] << np.uint64(8)) | raw[byte + 3]
            symbol = self._symbol[(window >> (32 - self.limit - (place & 7)).astype(np.uint64)) & mask]
            out[step, :n] = symbol
            at[:n] += self.lengths[symbol]
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return out[:, back].T[np.arange(len(out)) < counts[:, None]]
