"""Polynomial prefix hashes (Karp and Rabin, 1987) for computing the hash of any span in a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volute.llm.batches import sizes_to_offsets, flatten_bytes

# The three largest primes below 2**32, so that products fit in 64 bits, and an arbitrary base for each.
# Accidental collisions are negligible, but the bases are public, so an adversary could construct one.
PRIMES = np.array([[4_294_967_291], [4_294_967_279], [4_294_967_231]], np.uint64)
BASES = (1_732_050_807, 2_236_067_977, 2_645_751_311)


class PowerCache:
    """Cache of the modular powers of each base, extended on demand."""

    def __init__(self) -> None:
        self._table = np.ones((len(PRIMES), 1), np.uint32)

    def up_to(self, exponent: int) -> np.ndarray:
        while (n_cached := self._table.shape[1]) <= exponent:
            new_powers = (
                self._table[:, : exponent + 1 - n_cached]
                * _modular_power(n_cached)
                % PRIMES
            )
            self._table = np.hstack([self._table, new_powers.astype(np.uint32)])
        return self._table


class PrefixHashes:
    """Prefix hashes over concatenated texts. Positions are in code points; ``offsets`` holds the text boundaries."""

    def __init__(self, texts: pa.Array, powers: PowerCache):
        self.offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        # Add 1 to each code point so that NUL characters affect the hash.
        symbols = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        self._size = len(symbols)
        self._powers = powers.up_to(len(symbols))
        self._prefixes = np.zeros((len(PRIMES), self._size + 1), np.uint64)
        for prefixes, weights, (prime,) in zip(self._prefixes, self._powers, PRIMES):
            terms = symbols * weights[: self._size]
            terms -= terms // prime * prime
            np.cumsum(terms, out=prefixes[1:])

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent hashes for each span, with one row per prime."""
        return self._shifted(starts, lengths) * _modular_power(-self._size) % PRIMES

    def fingerprints(self) -> pa.Array:
        """Return the hashes of each full text as a 24-digit hex string."""
        hashes = self.spans(self.offsets[:-1], np.diff(self.offsets)).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in hashes], pa.string())

    def equal(
        self, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return (
            self._shifted(starts, lengths) == self._shifted(other_starts, lengths)
        ).all(axis=0)

    def extensions(
        self,
        positions: np.ndarray,
        other_positions: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Binary-search for the longest common extension length at each pair of positions, up to ``max_lengths``."""
        low = np.zeros_like(max_lengths)
        high = max_lengths
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backwards else 0
            is_match = self.equal(positions - shift, other_positions - shift, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def _shifted(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return span hashes aligned as if each span started immediately after the last text."""
        sums = (
            self._prefixes[:, starts + lengths] - self._prefixes[:, starts]
        ) % PRIMES
        return sums * self._powers[:, self._size - starts] % PRIMES


def _modular_power(exponent: int) -> np.ndarray:
    return np.array(
        [[pow(base, exponent, int(prime))] for base, (prime,) in zip(BASES, PRIMES)],
        np.uint64,
    )
