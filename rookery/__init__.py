"""rookery: chess game archives and live move feeds as Spark jobs.

Batch: clean a game archive, derive opening, player and day-part tables, and
report on openings, players and ratings.  Stream: route JSON feed lines, tie
moves to their games, score and check positions, and keep move logs and
per-game counters that are safe to replay.

Every public function takes and returns DataFrames (operators) or takes a
SparkSession plus a data folder (plans).  Nothing here creates a session on
import or collects data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
