"""fleetpulse: punctuality, ridership and quality analytics for scheduled bus services on Spark.

The library reads replicated operational tables (change rows stamped by the replication
service), keeps warehouse tables up to date incrementally, derives stop-visit and passenger
facts, builds point-in-time features for services, drivers, operators, routes and stops,
scores them, and profiles and clusters services. Every job is a Spark DataFrame plan.
"""

from fleetpulse.config import ModelConfig

__all__ = ["ModelConfig"]
