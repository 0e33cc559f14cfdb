"""Prediction, clustering and anomaly detection models trained on trip data.

Each model aggregates the trips into much smaller tables and trains on those, so iterating does
not require rescanning the trips.
"""
