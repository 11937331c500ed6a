"""PCA, the three regressors, and their tuning, evaluation and persistence."""
