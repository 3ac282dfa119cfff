"""pixellog: Spark jobs over the placement logs of a shared pixel canvas.

Each log line records who placed which color on which cell, and when. The
library turns raw delivered log files into typed placements, counts activity
by color, hour, user and cell, ranks users and cells, finds each cell's
dominant and latest color, renders heatmaps and color maps as PNG images on
the executors, publishes CSV reports, keeps a load registry, and maintains
the same counts live with Structured Streaming.

Layout:

- ``sources``: readers for log folders, tables and published reports.
- ``sinks``: writers for reports, tables and binary files.
- ``functions``: column expressions (parsing, color codes, heat shades, PNG).
- ``operators``: DataFrame-to-DataFrame transformations, one per analysis.
- ``plans``: end-to-end jobs that read a data folder and run an analysis.
- ``streaming``: live versions of the counts over files landing in a folder.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
