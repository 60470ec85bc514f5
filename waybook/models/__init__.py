"""Lightweight statistical models, fitted with aggregations and applied with joins."""

from waybook.models.cost import high_cost_probability
from waybook.models.province import missing_province_prediction
from waybook.models.volume import province_volume_forecast

__all__ = [
    "high_cost_probability",
    "missing_province_prediction",
    "province_volume_forecast",
]
