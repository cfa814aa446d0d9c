"""vistagrid: Spark jobs for geo-tagged camera frames and their embeddings.

The library ingests raw driving segments and frame files, validates and
composes camera poses, shards frames by geohash, keeps one current embedding
per frame, searches embeddings within map cells, builds per-shard cell
indexes, trains a pose encoder against image embeddings and reports on runs.

Layout:

- ``sources``: declared schemas, table readers and file writers.
- ``functions``: Column expressions (geohash, pose algebra, vector math).
- ``operators``: DataFrame in, DataFrame out building blocks.
- ``plans``: jobs that read the named tables from a folder and return results.
- ``streaming``: the same jobs over Structured Streaming sources.
"""

__version__ = "0.1.0"
