"""Production settings shared by the queries and the corpus pipeline."""

SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Sample as many tokens as the corpus contains, with near-uniform weights and at most two epochs per source.
MIXTURE = {"budget": 1.0, "entropy": 0.98, "max_epochs": 2.0}
