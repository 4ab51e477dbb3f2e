"""Recursive multi-step forecasting, where each day's prediction is fed back as history."""
