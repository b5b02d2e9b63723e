"""framebox: Spark jobs for annotated aerial-image datasets.

The library keeps an image catalog (frames), object boxes, a class list and a
registry of dataset-split namespaces as Parquet tables, and answers questions
about them with DataFrame plans built from Spark's own expressions:

- ``sources``: typed table readers, the image-file listing, raw annotation
  rows and uploaded GeoJSON FeatureCollections.
- ``functions``: column expressions for boxes, tags, arrays, text and time.
- ``operators``: DataFrame-to-DataFrame building blocks and queries.
- ``plans``: end-to-end jobs that read tables from a folder and return or
  write results.
- ``streaming``: Structured Streaming jobs over arriving annotation files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
