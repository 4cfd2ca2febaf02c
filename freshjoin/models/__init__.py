"""Data models: table schemas and the relationships between them."""

from freshjoin.models.base import ForeignKey, Frames, Model, Table
from freshjoin.models.chain import CHAIN
from freshjoin.models.shop import SHOP

MODELS = {model.name: model for model in (SHOP, CHAIN)}

__all__ = ["CHAIN", "MODELS", "SHOP", "ForeignKey", "Frames", "Model", "Table"]
