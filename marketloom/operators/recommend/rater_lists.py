"""Task-local computation of similarities between a block's entities and their co-raters, using its rater lists."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.functions.arrays import concat_ranges, find_runs, get_run_offsets
from marketloom.operators.recommend.similarity import similarities_from_co_ratings

# Compact type and scale factor per list column, used when the values fit. Ratings are encoded in half-star units.
COMPACT_ENCODINGS = {"entity": ("int", 1), "rating": ("tinyint", 2)}

_CO_RATINGS_PER_BATCH = 1 << 17
_SLOTS_PER_BATCH = 1 << 23

ColumnArrays = dict[str, np.ndarray]


def explode_rater_lists(rater_lists: pa.Table) -> pa.Table:
    """Explode the rater lists into one row per entry, with its ``counterpart``."""
    sizes = pc.coalesce(
        *(
            pc.list_value_length(rater_lists[name])
            for name in ("entity", "narrow_entity")
        )
    ).to_numpy()

    def decode_column(name: str) -> np.ndarray:
        wide = pc.list_flatten(rater_lists[name]).to_numpy()
        if name not in COMPACT_ENCODINGS:
            return wide
        narrow, (_, scale) = (
            pc.list_flatten(rater_lists[f"narrow_{name}"]).to_numpy(),
            COMPACT_ENCODINGS[name],
        )
        values = np.empty(sizes.sum(), wide.dtype)
        is_wide = np.repeat(rater_lists[name].is_valid().to_numpy(), sizes)
        values[is_wide], values[~is_wide] = wide, narrow / scale
        return values

    columns = {
        name: decode_column(name)
        for name in ("entity", "rating", "residual")
        if name in rater_lists.column_names
    }
    return pa.table(
        columns
        | {"counterpart": np.repeat(rater_lists["counterpart"].to_numpy(), sizes)}
    )


def top_k_by_weight(
    groups: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each group's top ``k`` weights (scaled by 1e9). Ties go to the earlier row."""
    order = np.argsort((groups << 32) - weights, kind="stable")
    starts, sizes = find_runs(groups.take(order))
    sizes = np.minimum(sizes, k)
    return order.take(concat_ranges(starts, sizes)), concat_ranges(
        np.ones_like(sizes), sizes
    )


class RaterLists:
    """Ratings for a subset of counterparts. An entity's similarities require every counterpart it has rated."""

    def __init__(
        self, rater_lists: pa.Table, measures: Sequence[str], rounded: bool = True
    ):
        rows = explode_rater_lists(rater_lists.sort_by("counterpart"))
        self.measures, self.rounded = measures, rounded
        self.values = {
            name: rows[name].to_numpy()
            for name in ("rating", "residual")
            if name in rows.column_names
        }
        self.counterparts = rows["counterpart"].to_numpy()
        self.entities, self.rater = np.unique(
            rows["entity"].to_numpy(), return_inverse=True
        )
        self.by_rater = np.argsort(self.rater, kind="stable")
        self.raters_in_order = self.entities.take(self.rater.take(self.by_rater))

    def links(self, entities: np.ndarray) -> Iterator[ColumnArrays]:
        """Yield the neighbours of sorted, distinct entities, in order. ``row`` is the entity's index."""
        for start, _, pairs, own_idx, other_idx in self._meetings(entities, 0):
            order = np.sort(pairs << 32 | np.arange(len(pairs)))
            pairs, order = order >> 32, order & 0xFFFFFFFF
            starts, sizes = find_runs(pairs)
            slots = np.repeat(np.arange(len(starts)), sizes)
            row, rater = np.divmod(
                pairs.take(starts) + start * len(self.entities), len(self.entities)
            )
            columns = {"row": row, "neighbour": self.entities.take(rater)}
            columns |= self._compared(
                slots, len(starts), own_idx.take(order), other_idx.take(order)
            )
            non_self_idx = np.flatnonzero(columns["neighbour"] != entities.take(row))
            yield {name: column.take(non_self_idx) for name, column in columns.items()}

    def candidates(
        self, entities: np.ndarray, counterparts: np.ndarray
    ) -> Iterator[ColumnArrays]:
        """Yield candidate neighbours, in order, for targets sorted by entity. ``row`` is the target's index."""
        offsets, counts = _find_key_ranges(self.counterparts, counterparts)
        starts, sizes = find_runs(entities)
        entity_idx = np.repeat(np.arange(len(starts)), sizes)
        bounds = np.r_[starts, len(entities)]
        slot_by_pair = np.full(max(_SLOTS_PER_BATCH, len(self.entities)), -1, np.int32)
        for start, end, pairs, own_idx, other_idx in self._meetings(
            entities[starts], np.bincount(entity_idx, counts)
        ):
            rows = np.arange(bounds[start], bounds[end])
            row = np.repeat(rows, counts[rows])
            rating_idx = concat_ranges(offsets[rows], counts[rows])
            target_pairs = (entity_idx.take(row) - start) * len(
                self.entities
            ) + self.rater.take(rating_idx)
            slot_by_pair[target_pairs] = np.arange(len(target_pairs))
            slots, target_slots = slot_by_pair.take(pairs), slot_by_pair.take(
                target_pairs
            )
            slot_by_pair[target_pairs] = -1
            matched = np.flatnonzero(slots >= 0)
            similarities = self._compared(
                slots.take(matched).astype(int),
                len(target_pairs),
                own_idx.take(matched),
                other_idx.take(matched),
            )

            overlap_idx = np.flatnonzero(similarities["n_common"].take(target_slots))
            row, rating_idx, target_slots = (
                row.take(overlap_idx),
                rating_idx.take(overlap_idx),
                target_slots.take(overlap_idx),
            )
            neighbour = self.entities.take(self.rater.take(rating_idx))
            columns = {
                name: column.take(target_slots) for name, column in similarities.items()
            }
            for name in self.measures:
                columns[name][neighbour == entities.take(row)] = 10**9
            yield {
                "row": row,
                "neighbour": neighbour,
                "rating": self.values["rating"].take(rating_idx),
            } | columns

    def _meetings(
        self, entities: np.ndarray, extra_cost: np.ndarray | int
    ) -> Iterator[tuple]:
        """Yield batches of entities: their index range and, per co-rating, the pair ID and both rating indices."""
        offsets, counts = _find_key_ranges(self.raters_in_order, entities)
        own_idx = self.by_rater.take(concat_ranges(offsets, counts))
        entity_idx = np.repeat(np.arange(len(entities)), counts)
        list_starts, lengths = _find_key_ranges(
            self.counterparts, self.counterparts.take(own_idx)
        )
        cumulative_cost = np.r_[
            0, np.cumsum(np.bincount(entity_idx, lengths, len(entities)) + extra_cost)
        ]
        bounds = np.r_[get_run_offsets(counts), len(own_idx)]
        start = 0
        while start < len(entities) and len(self.entities):
            end = (
                np.searchsorted(
                    cumulative_cost,
                    cumulative_cost[start] + _CO_RATINGS_PER_BATCH,
                    "right",
                )
                - 1
            )
            end = max(
                start + 1, min(end, start + _SLOTS_PER_BATCH // len(self.entities))
            )
            batch = slice(bounds[start], bounds[end])
            other_idx = concat_ranges(list_starts[batch], lengths[batch])
            pairs = np.repeat(
                (entity_idx[batch] - start) * len(self.entities), lengths[batch]
            ) + self.rater.take(other_idx)
            yield start, end, pairs, np.repeat(
                own_idx[batch], lengths[batch]
            ), other_idx
            start = end

    def _compared(
        self,
        slots: np.ndarray,
        num_slots: int,
        own_idx: np.ndarray,
        other_idx: np.ndarray,
    ) -> ColumnArrays:
        sides = {"a": own_idx, "b": other_idx}
        values = {
            f"{name}_{side}": column.take(sides[side])
            for name, column in self.values.items()
            for side in sides
        }
        return similarities_from_co_ratings(
            slots, num_slots, values, self.measures, self.rounded
        )


def _find_key_ranges(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each key's run. Missing keys have length 0."""
    starts = np.searchsorted(sorted_keys, keys)
    return starts, np.searchsorted(sorted_keys, keys, "right") - starts
