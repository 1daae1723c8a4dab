"""runwright: CI fleet analytics on Spark.

Profiles repositories from file-tree snapshots, generates and audits CI
workflow documents, scores change risk, tracks CI runs, classifies failures,
chooses and applies rule-based fixes, and reports on agent activity -- all as
DataFrame-to-DataFrame operators over whole fleets of repositories.
"""

__version__ = "0.1.0"
