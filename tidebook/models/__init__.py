"""Training, scoring and persistence for the ensemble's base models.

All training is distributed: MLlib trains the trees, and ridge regression merges per-partition moments. Each fitted
model is just a few arrays, so a single task can run all six on whole batches and forecast recursively, day by day.
"""
