"""caseload: Spark jobs for longitudinal unemployment-insurance records.

The library loads weekly certified-claim files and quarterly wage files into a
clean person-by-week panel, counts and averages claimants per week and group
(cross-sections), follows entry cohorts to measure how fast people leave
(exit curves), builds model features and evaluates ranked predictions, and
applies statistical disclosure control before anything is published.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver except bounded metadata (category levels, model
coefficients, per-partition counts).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
