"""Road traffic statistics from taxi position feeds, built on Spark DataFrames.

The library turns raw vehicle position reports into trajectories, matches
them to a directed road network and reports mean speed and sample count per
road edge and five-minute slot, together with data-quality and coverage
reports.  Every public function takes and returns DataFrames so that jobs
chain with ``DataFrame.transform`` and Catalyst plans them as a whole.
"""

__all__ = ["config"]
