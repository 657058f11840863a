"""Job settings, with defaults for a full-scale deployment."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field, fields

SEED = 42
USER_DIM = 128
VIDEO_DIM = 768
CONTEXT_DIM = 32
VALIDATION_FRACTION = 0.2
TOP_INTERESTS = 15
VOCABULARY_SIZE = 100
LIST_SIZE = 100
NUM_NEIGHBORS = 19
NUM_PROBED_CELLS = 10
SESSION_GAP_MINUTES = 30

# In bulk searches, each query also probes every cell whose centroid is within this margin, in squared distance, of
# the distance to its nearest centroid. A query between clusters therefore probes more cells than one inside a cluster.
PROBE_MARGIN = 0.5

# k-means stops when the relative drop in the sum of squared distances is below the tolerance, or at the iteration cap.
CLUSTERING_TOLERANCE = 0.002
CLUSTERING_ITERATIONS = 25

# The linear models clip each input to this many standard deviations from its mean, so that no outlier dominates.
MAX_INPUT_DEVIATIONS = 5.0

# Fraction of a candidate list filled by each strategy. The order breaks ties between equal fused scores.
STRATEGY_WEIGHTS = {
    "vector": 0.3,
    "popularity": 0.2,
    "content": 0.2,
    "collaborative": 0.3,
}
INDEX_KINDS = ("exact", "clustered")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class FeatureSettings:
    """Vector dimensions, the fraction of interactions held out for validation, and fitted vocabulary sizes.

    With ``hide_outcomes``, all user and video features are computed as of the end of the training period, and context
    vectors exclude the watch ratio. This prevents label leakage into validation scores.
    """

    user_dim: int = USER_DIM
    video_dim: int = VIDEO_DIM
    context_dim: int = CONTEXT_DIM
    validation_share: float = VALIDATION_FRACTION
    n_interests: int = TOP_INTERESTS
    n_terms: int = VOCABULARY_SIZE
    hide_outcomes: bool = False

    def __post_init__(self) -> None:
        _require(
            self.user_dim > 0 and self.user_dim % 2 == 0,
            "user_dim must be positive and even",
        )
        _require(
            self.video_dim >= self.n_terms,
            "video_dim must leave room for n_terms tag weights",
        )
        _require(self.context_dim >= 5, "context_dim must be at least 5")
        _require(
            0 <= self.validation_share <= 1, "validation_share must lie between 0 and 1"
        )


@dataclass(frozen=True)
class IndexSettings:
    """Exact or clustered index settings. If ``n_cells`` is unset, it is derived from the catalog size."""

    kind: str = "exact"
    n_cells: int | None = None
    n_probe: int = NUM_PROBED_CELLS

    def __post_init__(self) -> None:
        _require(self.kind in INDEX_KINDS, f"index kind must be one of {INDEX_KINDS}")
        _require(self.n_cells is None or self.n_cells > 0, "n_cells must be positive")
        _require(self.n_probe > 0, "n_probe must be positive")


@dataclass(frozen=True)
class RetrievalSettings:
    """Candidate list size, strategy weights, and the number of neighbors for collaborative filtering.

    Neighbors may have watched videos missing from the catalog; ``catalog_only`` excludes those videos from the lists.
    """

    n_candidates: int = 1000
    weights: dict[str, float] = field(default_factory=STRATEGY_WEIGHTS.copy)
    n_neighbors: int = NUM_NEIGHBORS
    catalog_only: bool = False

    def __post_init__(self) -> None:
        _require(
            self.n_candidates > 0 and self.n_neighbors > 0,
            "n_candidates and n_neighbors must be positive",
        )
        _require(
            self.weights.keys() == STRATEGY_WEIGHTS.keys(),
            f"weights must name {list(STRATEGY_WEIGHTS)}",
        )
        _require(
            all(weight >= 0 for weight in self.weights.values()),
            "weights must not be negative",
        )

    def list_size(self, strategy: str) -> int:
        return int(self.n_candidates * self.weights[strategy])


@dataclass(frozen=True)
class RankerSettings:
    """Architecture, training hyperparameters and the two objective weights of the transformer ranker.

    Training runs in ``n_shards`` tasks. Their weights are averaged after at most about ``steps_per_sync`` steps, and at
    least ``syncs_per_epoch`` times per epoch. The model depends on these settings, but not on cluster size. A
    ``held_out_share`` fraction of the training sessions is excluded from fitting and used for early stopping.
    """

    n_layers: int = 4
    n_heads: int = 8
    hidden_dim: int = 256
    dropout: float = 0.1
    batch_size: int = 128
    learning_rate: float = 0.001
    weight_decay: float = 0.0001
    epochs: int = 50
    patience: int = 5
    n_shards: int = 4
    syncs_per_epoch: int = 3
    steps_per_sync: int = 100
    held_out_share: float = 0.1
    click_weight: float = 0.7
    diversity_weight: float = 0.3

    def __post_init__(self) -> None:
        _require(
            self.hidden_dim % self.n_heads == 0,
            "hidden_dim must be a multiple of n_heads",
        )
        _require(0 <= self.dropout < 1, "dropout must be at least 0 and below 1")
        _require(
            min(self.batch_size, self.epochs, self.patience) > 0,
            "batch_size, epochs, patience must be positive",
        )
        _require(
            min(self.n_shards, self.syncs_per_epoch) > 0,
            "n_shards and syncs_per_epoch must be positive",
        )
        _require(self.steps_per_sync > 0, "steps_per_sync must be positive")
        _require(0 < self.held_out_share < 1, "held_out_share must lie between 0 and 1")


@dataclass(frozen=True)
class Settings:
    """All settings for a deployment."""

    features: FeatureSettings = field(default_factory=FeatureSettings)
    index: IndexSettings = field(default_factory=IndexSettings)
    retrieval: RetrievalSettings = field(default_factory=RetrievalSettings)
    ranker: RankerSettings = field(default_factory=RankerSettings)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse a TOML config. Omitted settings keep their defaults; unknown sections or keys raise an error."""
        section_factories = {
            section.name: section.default_factory for section in fields(cls)
        }
        config = tomllib.loads(text)
        _require(
            config.keys() <= section_factories.keys(),
            f"unknown sections: {sorted(config.keys() - section_factories.keys())}",
        )
        return cls(
            **{
                name: section_factories[name](**values)
                for name, values in config.items()
            }
        )
