"""Word shingles, MinHash signatures and their bands, as computed inside tasks."""

import math
from collections.abc import Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash

from tickerlake.llm.arrays import expand_ranges, find_run_starts, rolling_hash

_SHINGLE_BATCH_SIZE = 512


class MinHash:
    """Finds texts whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space and compared with A-Z lower-cased. A shorter text is one shingle.
    Bands have ``band_rows`` minima. Their number, and the agreement asked of two signatures, are chosen so
    that either step loses a pair exactly at the threshold with a probability of ``miss`` at most.
    """

    def __init__(
        self,
        width: int = 5,
        percent: int = 80,
        band_rows: int = 6,
        miss: float = 1e-6,
        seed: int = 0,
    ):
        if width < 1 or not 0 < percent < 100:
            raise ValueError(
                "width must be positive, and percent must lie between 0 and 100"
            )
        self.width, self.percent = width, percent
        similarity = percent / 100
        self.bands = math.ceil(math.log(miss) / math.log1p(-(similarity**band_rows)))
        hashes = self.bands * band_rows
        self.least_agreement = _binomial_quantile(hashes, similarity, miss)
        # Multiply-shift hashing is universal if the multiplier is odd and random (Dietzfelbinger et al., 1997).
        self._multipliers = np.random.default_rng(seed).integers(
            0, 2**64, hashes, np.uint64
        ) | np.uint64(1)

    def words(self, text: bytes) -> list[bytes]:
        """The words of a text, padded to one shingle with the empty word, which no text contains."""
        words = text.lower().split()
        return words + [b""] * (self.width - len(words)) if words else []

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.sort(rolling_hash(word_hashes, self.width))
        return hashes[find_run_starts(hashes)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        minima = np.full(len(self._multipliers), 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            products = (
                self._multipliers[:, None]
                * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(minima, products.min(axis=1), out=minima)
        # The highest bits of a minimum are all zero, so the bits below them tell minima apart.
        return (minima >> np.uint64(16)).astype(np.uint32)

    def fingerprint(self, text: bytes) -> tuple[int, bytes, np.ndarray | None]:
        """The size of a text's shingle set, a 128-bit address of that set, and the bucket of each band."""
        words = self.words(text)
        if not words:
            return 0, b"", None
        shingles = self.shingle_hashes(words)
        buckets = (
            (self.signature(shingles) * self._multipliers)
            .reshape(self.bands, -1)
            .sum(axis=1)
        )
        return len(shingles), xxhash.xxh3_128_digest(shingles), buckets.view(np.int64)


class ShingleSets:
    """The signatures and the exact shingle sets of some texts that have words, for comparing them."""

    def __init__(self, minhash: MinHash, texts: Sequence[bytes]):
        self._minhash = minhash
        words = [minhash.words(text) for text in texts]
        self._signatures = np.stack(
            [minhash.signature(minhash.shingle_hashes(each)) for each in words]
        )
        # Shingles are numbered through dictionaries, word by word, so equal numbers mean equal words.
        word_numbers = numbers = _dictionary_encode(
            pa.array(chain.from_iterable(words), pa.large_binary())
        )
        for offset in range(1, minhash.width):
            numbers = _dictionary_encode(
                pa.array(numbers[:-1] * len(word_numbers) + word_numbers[offset:])
            )
        bounds = [0, *accumulate(map(len, words))]
        sets = [
            np.unique(numbers[start : end - minhash.width + 1])
            for start, end in zip(bounds, bounds[1:])
        ]
        self._sizes = np.array([len(each) for each in sets])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._shingles = np.concatenate(sets)
        self._marked = np.zeros(len(numbers), bool)

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose signature agrees with that of text ``one``, and whose full set confirms it."""
        agreement = (self._signatures[others] == self._signatures[one]).sum(axis=1)
        others = others[agreement >= self._minhash.least_agreement]
        if not len(others):
            return others
        own = self._shingles[self._starts[one] : self._starts[one] + self._sizes[one]]
        sizes = self._sizes[others]
        self._marked[own] = True
        is_shared = self._marked[
            self._shingles[expand_ranges(self._starts[others], sizes)]
        ]
        self._marked[own] = False
        shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return others[
            100 * shared >= self._minhash.percent * (len(own) + sizes - shared)
        ]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _binomial_quantile(trials: int, chance: float, tail: float) -> int:
    """The greatest count that a binomial variable falls short of with a probability of ``tail`` at most."""
    masses = (
        math.exp(
            math.log(math.comb(trials, hits))
            + hits * math.log(chance)
            + (trials - hits) * math.log1p(-chance)
        )
        for hits in range(trials + 1)
    )
    return sum(total <= tail for total in accumulate(masses))
