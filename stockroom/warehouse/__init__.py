"""Warehouse storage, table contracts and generated dimensions."""

from stockroom.warehouse.sinks import Warehouse

__all__ = ["Warehouse"]
