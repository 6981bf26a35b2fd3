"""The river network: built once from flow-direction rasters, then traced with plain joins."""

from tailwater.operators.network.build import build_network, upstream_area
from tailwater.operators.network.river import Rasters, RiverNetwork, Rivers

__all__ = ["Rasters", "RiverNetwork", "Rivers", "build_network", "upstream_area"]
