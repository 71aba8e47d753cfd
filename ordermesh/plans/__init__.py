"""Build contexts, the model catalogue and jobs over a source location."""

from . import catalog, jobs
from .context import DETAIL_VIEWS, BuildContext

__all__ = ["BuildContext", "DETAIL_VIEWS", "catalog", "jobs"]
