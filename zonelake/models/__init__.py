"""Statistical models for imputing missing claim values and profiling prescribers."""
