"""Content-defined chunking of bytes into phrases.

Boundaries depend only on nearby bytes, so identical passages are split the same way.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tillmart.llm.batches import GOLDEN_GAMMA


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class PhraseBoundaries(NamedTuple):
    """Phrase start and end offsets. Each phrase overlaps later ones by the lookahead bytes that determined its end."""

    starts: np.ndarray
    ends: np.ndarray

    def symbols(self, data: bytes) -> list[int]:
        """Return a non-negative 63-bit hash of each phrase."""
        bounds = zip(self.starts.tolist(), self.ends.tolist(), strict=True)
        return [xxh3_64_intdigest(data[start:end]) >> 1 for start, end in bounds]


@dataclass(frozen=True)
class PhraseChunker:
    """Content-defined chunker for finding duplicate substrings of ``window`` bytes.

    A phrase starts wherever the minimum hash of the next ``span`` n-grams changes. Each window therefore contains at
    least one complete phrase, unless the text repeats within a span.
    """

    window: int

    @property
    def gram(self) -> int:
        """N-gram size in bytes, always a power of two."""
        return 1 << max(self.window.bit_length() - 4, 0)

    @property
    def span(self) -> int:
        """Number of n-grams covered by each sliding minimum."""
        return max((self.window - self.gram + 1) // 3, 1)

    @property
    def lookahead(self) -> int:
        """Number of bytes from an offset onward that determine whether a phrase starts there."""
        return self.span + self.gram - 1

    def gram_hashes(self, data: bytes) -> np.ndarray:
        """Return a polynomial hash of every byte n-gram."""
        hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
        for exponent in range(self.gram.bit_length() - 1):
            stride = 2**exponent
            hashes = (
                hashes[:-stride] * np.uint64(pow(int(GOLDEN_GAMMA), stride, 2**64))
                + hashes[stride:]
            )
        return hashes * GOLDEN_GAMMA

    def phrases(self, gram_hashes: np.ndarray) -> PhraseBoundaries:
        """Compute phrase boundaries from n-gram hashes. The text must be at least one window long."""
        min_hashes = sliding_minimum(gram_hashes, self.span)
        cut_points = np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
        return PhraseBoundaries(
            np.append(0, cut_points),
            np.append(cut_points + self.lookahead, len(gram_hashes) + self.gram - 1),
        )

    def whole_phrases(
        self, phrases: PhraseBoundaries, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the phrase each window starts in and the number of later phrases it fully contains."""
        phrase_idx = np.searchsorted(phrases.starts, window_starts, "right") - 1
        return phrase_idx, np.maximum(
            np.searchsorted(phrases.ends[:-1], window_starts + self.window, "right")
            - phrase_idx
            - 1,
            0,
        )
