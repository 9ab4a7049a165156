"""Brute-force reference implementations of the algorithms."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def best_similarities(sets: dict, threshold: float) -> dict:
    """Return each set's highest Jaccard similarity to any other, if it is at least the threshold."""
    best = {}
    for left, right in combinations(sets, 2):
        if (similarity := jaccard(sets[left], sets[right])) >= threshold:
            for key in (left, right):
                best[key] = max(similarity, best.get(key, 0))
    return best


def greedy_set_cover_picks(
    memberships: Iterable[tuple[tuple, tuple, object]],
) -> list[tuple]:
    """Run greedy set cover per scope on (scope, set key, item) tuples.

    Each result row holds the scope, pick number, set key, new item count and total items covered.
    """
    sets_by_scope = defaultdict(lambda: defaultdict(set))
    for scope, key, item in memberships:
        sets_by_scope[scope][key].add(item)
    picks = []
    for scope, sets in sorted(sets_by_scope.items()):
        covered, pick_no = set(), 0
        while any(items - covered for items in sets.values()):
            neg_gain, key = min(
                (-len(items - covered), key) for key, items in sets.items()
            )
            covered |= sets[key]
            pick_no += 1
            picks.append((*scope, pick_no, *key, -neg_gain, len(covered)))
    return picks
