"""Forecasts and fitted models. Order lines are aggregated before model fitting."""
