"""Multi-athlete running and nutrition analytics on Spark."""

from stridelake.config import RepRules, Settings
from stridelake.plans.logbook import Logbook
from stridelake.session import start_session
from stridelake.sources.warehouse import Warehouse

__all__ = ["Logbook", "RepRules", "Settings", "Warehouse", "start_session"]
