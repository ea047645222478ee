"""fraywatch: fight detection over camera video as Spark jobs.

Frames arrive as message-topic records (camera key, encoded still image, capture-time headers),
alerts as JSON messages and the labelled training corpus as a table of clip files.  Every job here
is a DataFrame transformation, the same on a batch table and, where Spark allows it, on a stream:

- ``fraywatch.sources``    read the topics, the clip corpus and stored model heads
- ``fraywatch.operators``  record parsing, image and sequence operators, scoring, metrics, datasets
- ``fraywatch.functions``  small per-row helpers (PNG and NPY readers, HOG, seeded draws, NumPy layers)
- ``fraywatch.plans``      named jobs that read a folder of tables and return a result DataFrame
- ``fraywatch.streaming``  the long-running jobs: ingest, detector, alert consumer, monitor
"""

__version__ = "0.1.0"
