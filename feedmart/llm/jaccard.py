"""Jaccard threshold checks in integer arithmetic, so rounding never drops pairs at the threshold."""

from fractions import Fraction


class JaccardBounds:
    """Bounds implied by a minimum Jaccard similarity. Sizes may be scalars, arrays or columns."""

    def __init__(self, threshold: float):
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"a similarity threshold must be above 0 and at most 1: {threshold}"
            )
        self._part, self._whole = ratio.as_integer_ratio()

    def reached(self, overlap, size_sum):
        """Return whether two sets or multisets with this overlap and size sum meet the threshold."""
        return overlap * (self._part + self._whole) >= size_sum * self._part

    def smallest_partner(self, size):
        """Return the minimum size of a matching set, which is also the minimum required overlap."""
        return -(-size * self._part // self._whole)

    def largest_partner(self, size, overlap):
        """Return the maximum size of a matching set that shares at most ``overlap`` elements."""
        return overlap * (self._part + self._whole) // self._part - size
