"""Token-level alignment between a document and an item.

A run contains all matches at one shift (position offset) between the two. An item with parallel
clauses or a list of numbers also matches its own copy shifted by one clause, so several runs may
claim the same tokens.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_BINDING_TYPE = pa.struct({"kind": pa.int8(), "old": pa.int64(), "new": pa.int64()})
_EXTENT_FIELDS = {"start": pa.int64(), "end": pa.int64(), "matched_tokens": pa.int32()}
_OCCURRENCES_TYPE = pa.list_(
    pa.struct(_EXTENT_FIELDS | {"bindings": pa.list_(_BINDING_TYPE)})
)

# (shift, token position in the item). Their sum is the token's position in the document.
Match = tuple[int, int]


def align_runs(runs: Column, max_drift: int) -> Column:
    """Align an array of runs into occurrences (start, end, matched_tokens, bindings).

    Each run has shift, start, end, covered (item positions) and bindings (by position). An
    occurrence binds each slot once, and no document token is counted twice.
    """

    def align(groups: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_occurrences(group.as_py(), max_drift)) for group in groups],
            _OCCURRENCES_TYPE,
        )

    return arrow_udf(align, from_arrow_type(_OCCURRENCES_TYPE))(runs)


def _iter_occurrences(
    runs: list[dict[str, Any]], max_drift: int
) -> Iterator[dict[str, Any]]:
    runs_by_shift = {run["shift"]: run for run in runs}
    bindings = {
        (run["shift"], binding["place"]): binding
        for run in runs
        for binding in run["bindings"]
    }
    for chain in _chain_matches(
        {run["shift"]: sorted(run["covered"]) for run in runs}, max_drift
    ):
        yield {
            "start": runs_by_shift[min(chain, key=sum)[0]]["start"],
            "end": runs_by_shift[max(chain, key=sum)[0]]["end"],
            "matched_tokens": len(chain),
            "bindings": [bindings[match] for match in chain if match in bindings],
        }


def _chain_matches(
    positions_by_shift: Mapping[int, Sequence[int]], max_drift: int
) -> Iterator[list[Match]]:
    """Yield all matches as one chain or, if any conflict, as collinear chains.

    Within a collinear chain, the shift changes by at most `max_drift` per step. Tokens are assigned
    to the longest chain, with ties broken by the smallest total change in shift.
    """
    matches = [
        (shift, pos)
        for shift, positions in positions_by_shift.items()
        for pos in positions
    ]
    if len(matches) == len({pos for _, pos in matches}) == len(set(map(sum, matches))):
        yield matches
        return

    # The best chain ending at each match, as (length, negated total drift, previous match).
    best: dict[Match, tuple[int, int, Match | None]] = {}
    for shift, pos in sorted(matches, key=sum):
        candidates = [(1, 0, None)]
        for prev_shift in range(shift - max_drift, shift + max_drift + 1):
            if n_before := bisect_left(
                positions_by_shift.get(prev_shift, ()),
                min(pos, pos + shift - prev_shift),
            ):
                prev_match = prev_shift, positions_by_shift[prev_shift][n_before - 1]
                length, neg_drift, _ = best[prev_match]
                candidates.append(
                    (length + 1, neg_drift - abs(shift - prev_shift), prev_match)
                )
        best[shift, pos] = max(candidates)

    chain_ends = sorted(
        (shift, positions[-1]) for shift, positions in positions_by_shift.items()
    )
    chains = []
    for match in sorted(chain_ends, key=lambda end: best[end][:2], reverse=True):
        chains.append([match])
        while match := best[match][2]:
            chains[-1].append(match)

    # Emit complete chains first, then the remainders of chains with tokens already assigned.
    used_positions = set()
    for require_complete in (True, False):
        for chain in chains:
            unused = [match for match in chain if sum(match) not in used_positions]
            if unused and (len(unused) == len(chain) or not require_complete):
                used_positions.update(map(sum, unused))
                yield unused
