"""Relational operators for keyed time series, each a DataFrame -> DataFrame function."""
from millstream.operators.ranking import number_within, rank_changes, top_changes
from millstream.operators.peaks import collect_peaks

__all__ = [
    "number_within",
    "rank_changes",
    "top_changes",
    "collect_peaks",
]
