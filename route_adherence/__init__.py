"""Route adherence on Spark: the share of planned store visits that field staff completed."""

from route_adherence.dataset import Dataset
from route_adherence.settings import Rules

__all__ = ["Dataset", "Rules"]
