"""Distributed training and inference for forecasting models."""
