"""General DataFrame operators used by the warehouse jobs."""

from starmart.operators.asof import band_join, nearest_within, nearest_within_bucketed
from starmart.operators.keys import with_dense_ids

__all__ = [
    "band_join",
    "nearest_within",
    "nearest_within_bucketed",
    "with_dense_ids",
]
