"""A booking warehouse for an airline's network planning, built on PySpark."""

from travel_mart.session import build_session
from travel_mart.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
