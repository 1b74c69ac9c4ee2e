"""pennant: clean and count championship-finals archives with Spark.

The library turns raw comma-separated finals text into typed rows, renames
historical team names from an alias dictionary, tags champions East or West
from a cut-off season on, counts titles per team and area, and writes the
counts as one output per area.  Every step is a DataFrame transformation, so
the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
