"""Local-business recommendations on Spark: load ratings, compute user and business similarity, serve requests."""

from tastemesh.dataset import Dataset, DerivedDataset, StoredDataset
from tastemesh.operators.user_similarity import NeighborRule
from tastemesh.session import build_session, configure
from tastemesh.sources.store import Store

__all__ = [
    "Dataset",
    "DerivedDataset",
    "NeighborRule",
    "Store",
    "StoredDataset",
    "build_session",
    "configure",
]
