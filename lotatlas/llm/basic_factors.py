"""The runs of token sequences, from a dictionary of basic factors (Karp, Miller and Rosenberg, 1972).

This is the work within one task. A basic factor is a stretch whose length is a power of two, and the dictionary gives
equal ones of a text equal names. If a run has the period q and `size <= q < 2 * size`, the factor of that size at its
start occurs again q tokens later. The occurrences that follow within twice the size form a handful of arithmetic
progressions, and since the run cannot grow to the left, one of those two occurrences opens its progression. Each level
therefore proposes a few periods per token, which the dictionary then extends to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lotatlas.llm.words import enumerate_groups

# The name of a factor that occurs only once in its text, or reaches beyond it.
_UNIQUE_LABEL = 0


def _label_repeated_keys(
    places: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Those of the ascending `places` whose key is not unique, ordered by key and place, and a name for each key."""
    order = np.argsort(keys, kind="stable")
    is_first = np.diff(keys[order], prepend=-1) != 0
    is_shared = ~(is_first & np.append(is_first[1:], True))
    return places[order[is_shared]], np.cumsum(is_first[is_shared])


def _iter_factor_levels(
    tokens: np.ndarray, text_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the sizes 1, 2, 4 and so on: each place's name, and the places of repeated factors by name and place.

    A factor with a unique half is unique, so every level looks only at what the one before it found repeated.
    """
    base, size = len(tokens) + 1, 1
    occurrences, labels = _label_repeated_keys(
        np.arange(len(tokens)), text_ends * base + tokens
    )
    while len(occurrences):
        names = np.full(base, _UNIQUE_LABEL, np.int32)
        names[occurrences] = labels
        yield names, occurrences
        places = np.flatnonzero(names)
        places = places[places + 2 * size <= text_ends[places]]
        places = places[names[places + size] != _UNIQUE_LABEL]
        occurrences, labels = _label_repeated_keys(
            places, names[places].astype(np.int64) * base + names[places + size]
        )
        size *= 2


def _iter_run_candidates(
    names: np.ndarray, occurrences: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Earlier and later occurrences of one factor, `size` to twice that apart, of which one opens a progression.

    Occurrences that overlap by half or more belong to one progression. Two of those never give a smallest period.
    """
    labels = names[occurrences]
    numbers = np.arange(len(occurrences))
    opens = (np.diff(labels, prepend=_UNIQUE_LABEL) != 0) | (
        2 * np.diff(occurrences, prepend=0) > size
    )
    openers = numbers[opens]
    progression = np.cumsum(opens) - 1
    # Two openers meet when the earlier looks ahead, so only the others need to look back.
    for direction, looking in ((1, numbers), (-1, numbers[~opens])):
        distance = direction
        while len(looking):
            looking = looking[
                (0 <= progression[looking] + distance)
                & (progression[looking] + distance < len(openers))
            ]
            opener = openers[progression[looking] + distance]
            earlier, later = (occurrences[looking], occurrences[opener])[::direction]
            in_reach = (labels[looking] == labels[opener]) & (
                later - earlier < 2 * size
            )
            is_proposed = in_reach & (later - earlier >= size)
            yield earlier[is_proposed], later[is_proposed]
            looking = looking[in_reach]
            distance = distance + direction


def _find_first_mismatch(
    dictionary: list[np.ndarray],
    later: np.ndarray,
    periods: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """The first place from `later` on that differs from the one a period before it, or else the `limit`."""
    reached = later.copy()
    for level, names in reversed(list(enumerate(dictionary))):
        agrees = (
            (reached < limit)
            & (names[reached] != _UNIQUE_LABEL)
            & (names[reached] == names[reached - periods])
        )
        reached[agrees] += 1 << level
    return reached


def find_runs(
    tokens: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every maximal stretch that holds its period twice, by start and period.

    `tokens` are numbers below their own count, from consecutive texts of `counts` tokens. No run leaves its text.
    """
    text, place_in_text = enumerate_groups(counts)
    text_ends = np.cumsum(counts)[text]
    dictionary = []
    opened = [np.empty((2, 0), np.int64)]
    for names, occurrences in _iter_factor_levels(tokens, text_ends):
        for earlier, later in _iter_run_candidates(
            names, occurrences, size=1 << len(dictionary)
        ):
            is_leftmost = (place_in_text[earlier] == 0) | (
                tokens[earlier - 1] != tokens[later - 1]
            )
            opened.append(np.stack([earlier[is_leftmost], later[is_leftmost]]))
        dictionary.append(names)
    starts, later = np.concatenate(opened, axis=1)
    periods = later - starts
    ends = _find_first_mismatch(dictionary, later, periods, text_ends[starts])
    runs = np.stack([starts, ends, periods])[:, ends - starts >= 2 * periods]
    # A stretch may also be proposed with a multiple of its period. At one start, longer runs have longer periods.
    runs = runs[:, np.lexsort(runs[::-1])]
    return tuple(runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)])
