"""Generate counterfactual texts by substituting identity terms."""

import re
from collections.abc import Sequence
from zlib import crc32

# Identity terms, grouped into families of interchangeable words. The first word of each family is its neutral term.
IDENTITY_FAMILIES = (
    (
        "ordinary african american arab asian atheist bisexual black blind buddhist catholic chinese christian deaf "
        "disabled elderly european female gay hindu hispanic indian jewish latino lesbian male mexican muslim queer "
        "sikh straight transgender white"
    ).split(),
    (
        "people africans americans arabs asians atheists buddhists catholics christians europeans gays hindus "
        "immigrants indians jews latinos lesbians men mexicans muslims refugees sikhs women"
    ).split(),
    "person boy girl immigrant jew man refugee woman".split(),
)


class IdentitySwapper:
    """Replaces identity terms in a text using case-insensitive, whole-word matching."""

    def __init__(
        self, families: Sequence[Sequence[str]] = IDENTITY_FAMILIES, num_swaps: int = 3
    ) -> None:
        self.terms = sorted({term.lower() for _, *terms in families for term in terms})
        self.neutral_words = [neutral for neutral, *_ in families]
        self._swaps = num_swaps
        self._places = {
            term.lower(): (family, index)
            for family in families
            for index, term in enumerate(family[1:])
        }
        self._word = re.compile(r"[^\W\d_]+")

    def counterfactuals(self, text: str) -> list[str]:
        """Return a neutral variant and ``num_swaps`` variants seeded by the text's hash, or [] if no term matches."""
        if self._places.keys().isdisjoint(self._word.findall(text.lower())):
            return []
        seeds = [crc32(text.encode(), i) for i in range(self._swaps)]
        return [
            self._word.sub(lambda match: self._swap(match[0], seed), text)
            for seed in (None, *seeds)
        ]

    def _swap(self, word: str, seed: int | None) -> str:
        if word.lower() not in self._places:
            return word
        (neutral, *terms), index = self._places[word.lower()]
        if seed is None or len(terms) == 1:
            return neutral
        return terms[(index + 1 + seed % (len(terms) - 1)) % len(terms)]
