"""Statistical models. Training and scoring are both distributed and deterministic."""
